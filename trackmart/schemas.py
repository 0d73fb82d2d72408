"""Schemas shared by every job: the canonical track record and raw inputs."""

from pyspark.sql import types as T

# The 18 canonical track columns, in the order of the combined table.
TRACK_FIELDS = [
    ("track_uri", T.StringType()),
    ("track_name", T.StringType()),
    ("artist_uri", T.StringType()),
    ("artist_names", T.StringType()),
    ("album_uri", T.StringType()),
    ("album_name", T.StringType()),
    ("release_date", T.DateType()),
    ("disk_number", T.IntegerType()),
    ("track_number", T.IntegerType()),
    ("duration_min", T.DoubleType()),
    ("explicit", T.BooleanType()),
    ("popularity", T.IntegerType()),
    ("isrc", T.StringType()),
    ("added_by", T.StringType()),
    ("added_at", T.TimestampType()),
    ("artist_genres", T.StringType()),
    ("label", T.StringType()),
    ("copyrights", T.StringType()),
]
TRACK_COLUMNS = [name for name, _ in TRACK_FIELDS]
TRACK_SCHEMA = T.StructType([T.StructField(n, t, True) for n, t in TRACK_FIELDS])

# Export header names and the canonical column each one feeds.  Other header
# names (Tempo, Energy, Time Signature) are ignored.
EXPORT_HEADER_TO_COLUMN = {
    "Track URI": "track_uri",
    "Track Name": "track_name",
    "Artist URI(s)": "artist_uri",
    "Artist Name(s)": "artist_names",
    "Album URI": "album_uri",
    "Album Name": "album_name",
    "Album Release Date": "release_date",
    "Disc Number": "disk_number",
    "Track Number": "track_number",
    "Track Duration (ms)": "duration_min",
    "Explicit": "explicit",
    "Popularity": "popularity",
    "ISRC": "isrc",
    "Added By": "added_by",
    "Added At": "added_at",
    "Artist Genres": "artist_genres",
    "Label": "label",
    "Copyrights": "copyrights",
}

# Typed export columns; the remaining ones are plain stripped text.
TYPED_EXPORT_COLUMNS = [
    "release_date",
    "disk_number",
    "track_number",
    "duration_min",
    "explicit",
    "popularity",
    "added_at",
]

CREDIT = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("uri", T.StringType()),
    T.StructField("name", T.StringType()),
])
ALBUM_REF = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("uri", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("release_date", T.StringType()),
])
TRACK = T.StructType([
    T.StructField("uri", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("disc_number", T.IntegerType()),
    T.StructField("track_number", T.IntegerType()),
    T.StructField("duration_ms", T.LongType()),
    T.StructField("explicit", T.BooleanType()),
    T.StructField("popularity", T.IntegerType()),
    T.StructField("external_ids", T.StructType([T.StructField("isrc", T.StringType())])),
    T.StructField("artists", T.ArrayType(CREDIT)),
    T.StructField("album", ALBUM_REF),
])
ITEM = T.StructType([
    T.StructField("added_at", T.StringType()),
    T.StructField("added_by", T.StructType([T.StructField("id", T.StringType())])),
    T.StructField("track", TRACK),
])

# One landed playlist page.
PAGE_SCHEMA = T.StructType([
    T.StructField("page_id", T.LongType()),
    T.StructField("snapshot_id", T.LongType()),
    T.StructField("playlist_id", T.StringType()),
    T.StructField("page_no", T.IntegerType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("items", T.ArrayType(ITEM)),
])

#: The pages with no more of their items than which tracks they hold, which is much quicker to read.
PAGE_TRACKS_SCHEMA = T.StructType([
    *(f for f in PAGE_SCHEMA.fields if f.name != "items"),
    T.StructField("items", T.ArrayType(T.StructType([
        T.StructField("track", T.StructType([T.StructField("uri", T.StringType())]))]))),
])

MANIFEST_SCHEMA = T.StructType([
    T.StructField("snapshot_id", T.LongType()),
    T.StructField("playlist_id", T.StringType()),
    T.StructField("page_count", T.IntegerType()),
    T.StructField("item_count", T.IntegerType()),
    T.StructField("written_at", T.TimestampType()),
])

EXPORT_LINE_SCHEMA = T.StructType([
    T.StructField("line_id", T.LongType()),
    T.StructField("source_file", T.StringType()),
    T.StructField("line_no", T.IntegerType()),
    T.StructField("value", T.StringType()),
])

ARTIST_SCHEMA = T.StructType([
    T.StructField("artist_id", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("genres", T.ArrayType(T.StringType())),
    T.StructField("popularity", T.IntegerType()),
    T.StructField("followers", T.LongType()),
])

ALBUM_SCHEMA = T.StructType([
    T.StructField("album_id", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("album_type", T.StringType()),
    T.StructField("release_date", T.StringType()),
    T.StructField("label", T.StringType()),
    T.StructField("copyrights", T.ArrayType(T.StructType([
        T.StructField("type", T.StringType()),
        T.StructField("text", T.StringType()),
    ]))),
    T.StructField("total_tracks", T.IntegerType()),
])
