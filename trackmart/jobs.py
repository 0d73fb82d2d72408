"""One entry point per named query: ``query(spark, data_dir) -> DataFrame``.

``data_dir`` holds the raw input tables as ``<name>.parquet``.  Each entry
point reads what it needs, runs the plan, stores the tables the job is
responsible for and returns a DataFrame of the result.  Stored tables go to
the session catalog (external Parquet tables under ``spark.checkpoint.dir``).
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from trackmart.plans import graph as gr
from trackmart.plans import historic as hist
from trackmart.plans import learning as ml
from trackmart.plans import live as lv
from trackmart.plans import marts
from trackmart.plans import playlists as pl
from trackmart.plans import recommendations as rec
from trackmart.plans import reports as rp
from trackmart.plans import sketches as sk
from trackmart.operators.sets import union_all
from trackmart.sources.files import (
    drop_external_table,
    load_ndjson,
    load_parquet,
    materialize,
    read_numbered_lines,
    write_lines,
    write_ndjson,
    write_parquet,
)
from trackmart.sources.inputs import read_input
from trackmart.sources.storage import new_run_dir
from trackmart.schemas import PAGE_TRACKS_SCHEMA, TRACK_SCHEMA


# ---------------------------------------------------------------- inputs

def _lines(spark, d):
    return read_input(spark, d, "export_lines")


def _live_inputs(spark, d):
    return (read_input(spark, d, "playlist_pages"), read_input(spark, d, "snapshot_manifests"),
            read_input(spark, d, "artist_profiles"), read_input(spark, d, "album_details"))


def _page_tracks(spark, d):
    return read_input(spark, d, "playlist_pages", PAGE_TRACKS_SCHEMA)


def historic_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cleaned historic feed, as a plan (nothing stored)."""
    return hist.ingest_historic(_lines(spark, data_dir))


def live_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The live feed, as a plan (nothing stored)."""
    return lv.ingest_live(*_live_inputs(spark, data_dir))


def history_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every complete snapshot's rows, as a plan (nothing stored)."""
    return lv.snapshot_history(*_live_inputs(spark, data_dir))


def tracks_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The combined track table, as a plan (nothing stored)."""
    return marts.combine_tracks(historic_rows(spark, data_dir), live_rows(spark, data_dir))


# ---------------------------------------------------------------- ingest

def ingest_historic_export(spark: SparkSession, data_dir: str, table: str = "historic") -> DataFrame:
    """Clean all export lines, stage Parquet (proleptic Gregorian dates) and replace the table.

    Quarantined lines are written beside the clean rows and loaded as
    ``<table>_quarantine``.
    """
    return _replace_historic(spark, _lines(spark, data_dir), table)


def ingest_csv_files(spark: SparkSession, folder: str, table: str = "historic") -> DataFrame:
    """Clean all CSV export files below a folder, each by its own header, and replace the table.

    Lines that do not parse are loaded as ``<table>_quarantine``, with file and line number.
    """
    return _replace_historic(spark, read_numbered_lines(spark, folder), table)


def _replace_historic(spark: SparkSession, lines: DataFrame, table: str) -> DataFrame:
    classified = hist.classify_lines(lines)
    run = new_run_dir(spark, "historic")
    write_parquet(hist.parsed_records(classified).dropDuplicates(), f"{run}/clean")
    write_parquet(hist.quarantined_lines(classified), f"{run}/quarantine")
    load_parquet(spark, f"{run}/quarantine", f"{table}_quarantine")
    return load_parquet(spark, f"{run}/clean", table)


def repair_export_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quote-repair every export line; write the repaired text folder and return (line_id, value)."""
    repaired = hist.repaired_lines(_lines(spark, data_dir))
    write_lines(repaired, f"{new_run_dir(spark, 'repaired_lines')}/text")
    return repaired


def quarantine_export_lines(spark: SparkSession, data_dir: str,
                            table: str = "historic_quarantine") -> DataFrame:
    """Lines that cannot be parsed into their header's fields, stored beside the clean table."""
    return materialize(hist.quarantined_lines(hist.classify_lines(_lines(spark, data_dir))), table)


def export_file_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per export file: lines, headers, quarantined, parsed and distinct clean records."""
    return hist.export_file_summary(hist.classify_lines(_lines(spark, data_dir)))


def export_value_rejections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per typed export column: non-empty fields and those that cleaning turned NULL."""
    return hist.export_value_rejections(hist.classify_lines(_lines(spark, data_dir)))


def load_live_tracks(spark: SparkSession, data_dir: str, table: str = "live") -> DataFrame:
    """Build the live rows, stage them as JSON lines (NULLs kept) and replace the table in one load."""
    staged = f"{new_run_dir(spark, 'live')}/staged"
    write_ndjson(live_rows(spark, data_dir), staged)
    return load_ndjson(spark, staged, table, TRACK_SCHEMA)


def live_snapshot_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows of every complete snapshot, written as a folder partitioned by snapshot_id.

    The folder is read back by path, so partitions are discovered from the
    layout instead of being registered one by one in the catalog.
    """
    rows = history_rows(spark, data_dir)
    path = f"{new_run_dir(spark, 'live_history')}/history"
    # Tasks move their own files into place; the folder is new, so nobody reads it before the end.
    (rows.repartition("snapshot_id").write.mode("errorifexists").option("mapreduce.fileoutputcommitter.algorithm.version", 2)
     .partitionBy("snapshot_id").parquet(path))
    return spark.read.schema(rows.schema).parquet(path).select(*rows.columns)


def combine_tracks(spark: SparkSession, data_dir: str, table: str = "tracks") -> DataFrame:
    """Union of both feeds, stored as the tracks table."""
    return materialize(tracks_rows(spark, data_dir), table)


def build_track_master(spark: SparkSession, data_dir: str, table: str = "track_master") -> DataFrame:
    """One current record per track, merged from both feeds, stored."""
    return materialize(marts.track_master(historic_rows(spark, data_dir), live_rows(spark, data_dir)), table)


def build_marts(spark: SparkSession, data_dir: str, database: str | None = None) -> DataFrame:
    """Rebuild tracks and the thirteen derived tables; return the tracks rows.

    Both feeds and tracks are stored once and every derived table reads the
    stored copies, so a rerun over unchanged input rebuilds identical tables.
    The view ``combine_tracks`` shows tracks under the name of its own job.
    """
    prefix = f"{database}." if database else ""
    historic = materialize(historic_rows(spark, data_dir), f"{prefix}mart_historic")
    live = materialize(live_rows(spark, data_dir), f"{prefix}mart_live")
    tracks = materialize(marts.combine_tracks(historic, live), f"{prefix}tracks")
    spark.sql(f"CREATE OR REPLACE VIEW {prefix}combine_tracks AS SELECT * FROM {prefix}tracks")
    feeds = {"tracks": tracks, "live": live, "historic": historic}
    for name, (feed, _) in marts.MART_MODELS.items():
        materialize(marts.rows_to_store(name, feeds[feed]), f"{prefix}{name}")
    return tracks


# ---------------------------------------------------------------- marts

def _stored(spark, name, df):
    """Store a mart and return it in its order, which the files alone do not keep."""
    return materialize(df, name).orderBy(*marts.ORDERS[name]()) if name in marts.ORDERS else materialize(df, name)


def popular_live(spark: SparkSession, data_dir: str) -> DataFrame:
    """Live rows with popularity above 50, stored."""
    return _stored(spark, "popular_live", marts.popular_live(live_rows(spark, data_dir)))


def popular_historic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Historic rows with popularity above 50, stored."""
    return _stored(spark, "popular_historic", marts.popular_historic(historic_rows(spark, data_dir)))


def track_genres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct (track name, genre) pairs, stored."""
    return _stored(spark, "track_genres", marts.track_genres(tracks_rows(spark, data_dir)))


def genre_artist_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Artist-by-genre expansion of every track row, stored."""
    return _stored(spark, "genre_artist_tracks", marts.genre_artist_tracks(tracks_rows(spark, data_dir)))


def genre_artist_popularity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean and maximum popularity per genre, artist and track name, stored."""
    return _stored(spark, "genre_artist_popularity",
                   marts.genre_artist_popularity(tracks_rows(spark, data_dir)))


def genre_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row count and mean popularity per genre, stored."""
    return _stored(spark, "genre_summary", marts.genre_summary(tracks_rows(spark, data_dir)))


def genre_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Genre summary per release year, stored."""
    return _stored(spark, "genre_by_year", marts.genre_by_year(tracks_rows(spark, data_dir)))


def tracks_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row count and mean popularity per release year, stored."""
    return _stored(spark, "tracks_by_year", marts.tracks_by_year(tracks_rows(spark, data_dir)))


def top_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 labels with the most rows, stored."""
    return _stored(spark, "top_labels", marts.top_labels(tracks_rows(spark, data_dir)))


def artist_popularity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean popularity and distinct tracks per artist, stored."""
    return _stored(spark, "artist_popularity", marts.artist_popularity(tracks_rows(spark, data_dir)))


def top_artists_by_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 artists with the most distinct tracks, stored."""
    return _stored(spark, "top_artists_by_tracks",
                   marts.top_artists_by_tracks(tracks_rows(spark, data_dir)))


def artist_collaborations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weighted collaboration edges, stored."""
    return _stored(spark, "artist_collaborations",
                   marts.artist_collaborations(tracks_rows(spark, data_dir)))


def artist_label_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Artist, label and track occurrences with their copies, stored."""
    return _stored(spark, "artist_label_tracks", marts.artist_label_tracks(tracks_rows(spark, data_dir)))


# ---------------------------------------------------------------- reports on tracks

def credit_string_popularity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean popularity per unsplit artist credit string."""
    return rp.credit_string_popularity(tracks_rows(spark, data_dir))


def credit_string_track_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct tracks per unsplit artist credit string."""
    return rp.credit_string_track_counts(tracks_rows(spark, data_dir))


def credit_count_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows whose URI and name credit lists have different lengths."""
    return rp.credit_count_mismatch(tracks_rows(spark, data_dir))


def cross_feed_credit_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track URIs credited to different artist sets in different rows."""
    return rp.cross_feed_credit_conflicts(tracks_rows(spark, data_dir))


def isrc_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recording codes attached to several track URIs."""
    return rp.isrc_conflicts(tracks_rows(spark, data_dir))


def duplicate_track_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records present more than once in the combined table."""
    return rp.duplicate_track_rows(tracks_rows(spark, data_dir))


def artist_name_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Artist URIs credited under several names."""
    return rp.artist_name_variants(tracks_rows(spark, data_dir))


def feed_popularity_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Historic against live popularity of tracks in both feeds."""
    return rp.feed_popularity_drift(historic_rows(spark, data_dir), live_rows(spark, data_dir))


def genre_cooccurrence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Genre pairs carried by one row, in distinct tracks."""
    return rp.genre_cooccurrence(tracks_rows(spark, data_dir))


def label_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, distinct tracks and mean popularity per label and release year."""
    return rp.label_by_year(tracks_rows(spark, data_dir))


def artist_release_span(spark: SparkSession, data_dir: str) -> DataFrame:
    """First and last release and distinct tracks and albums per artist."""
    return rp.artist_release_span(tracks_rows(spark, data_dir))


def genre_track_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean duration, explicit share and distinct tracks per genre."""
    return rp.genre_track_profile(tracks_rows(spark, data_dir))


def curator_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, distinct tracks and active period per curator."""
    return rp.curator_activity(tracks_rows(spark, data_dir))


def monthly_additions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Additions per feed and UTC month."""
    return rp.monthly_additions(historic_rows(spark, data_dir), live_rows(spark, data_dir))


def album_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, distinct tracks, mean popularity and labels per album."""
    return rp.album_summary(tracks_rows(spark, data_dir))


def top_tracks_by_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten most popular distinct tracks per genre."""
    return rp.top_tracks_by_genre(tracks_rows(spark, data_dir))


def label_artist_roster(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct artists and tracks per label."""
    return rp.label_artist_roster(tracks_rows(spark, data_dir))


def near_duplicate_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track URIs grouped as one recording by normalised name, artists and length."""
    return rp.near_duplicate_tracks(tracks_rows(spark, data_dir))


# ---------------------------------------------------------------- snapshots and playlists

def incomplete_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed snapshots without a manifest."""
    pages, manifests, _, _ = _live_inputs(spark, data_dir)
    return pl.incomplete_snapshots(pages, manifests)


def manifest_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Manifest counts against landed pages and items."""
    pages, manifests, _, _ = _live_inputs(spark, data_dir)
    return pl.manifest_consistency(pages, manifests)


def late_manifests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Manifests written after a newer snapshot of their playlist was announced."""
    return pl.late_manifests(read_input(spark, data_dir, "snapshot_manifests"))


def unresolved_artist_lookups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Credited artist ids missing from the artist profiles."""
    pages, manifests, artists, _ = _live_inputs(spark, data_dir)
    return pl.unresolved_artist_lookups(pages, manifests, artists)


def unresolved_album_lookups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Album ids missing from the album details."""
    pages, manifests, _, albums = _live_inputs(spark, data_dir)
    return pl.unresolved_album_lookups(pages, manifests, albums)


def _snapshot_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """The distinct tracks of every complete snapshot, stored once as they are compared several times."""
    return materialize(history_rows(spark, data_dir).select("playlist_id", "snapshot_id", "track_uri").distinct(), "snapshot_tracks")


def playlist_snapshot_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tracks added and removed between consecutive complete snapshots."""
    return pl.playlist_snapshot_diff(_snapshot_tracks(spark, data_dir))


def playlist_churn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Snapshots, current size and total churn per playlist."""
    history = _snapshot_tracks(spark, data_dir)
    return pl.playlist_churn(history, pl.playlist_snapshot_diff(history))


def playlist_membership_history(spark: SparkSession, data_dir: str,
                                table: str = "playlist_membership_history") -> DataFrame:
    """The periods during which each track was on each playlist, stored."""
    pages, manifests, _, _ = _live_inputs(spark, data_dir)
    return materialize(pl.membership_history(pages, manifests), table)


def playlist_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten best tracks for each playlist that it does not list yet, from playlists that share tracks with it."""
    pages, manifests, _, _ = _live_inputs(spark, data_dir)
    return rec.recommend(materialize(rec.current_lists(pages, manifests), "playlist_tracks"))


def track_playlist_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Playlists and listings per track in the current snapshots."""
    pages, manifests, artists, albums = _live_inputs(spark, data_dir)
    current = lv.current_snapshots(pages, manifests)
    return pl.track_playlist_reach(
        lv.snapshot_history(lv.pages_of(pages, current), manifests, artists, albums), current)


def snapshot_popularity_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """First, last and range of popularity per track over observed snapshots."""
    pages = read_input(spark, data_dir, "playlist_pages")
    return pl.snapshot_popularity_trend(history_rows(spark, data_dir), pages)


# ---------------------------------------------------------------- approximate and sampled

def approx_distinct_tracks_by_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct tracks per genre."""
    return sk.approx_distinct_tracks_by_genre(tracks_rows(spark, data_dir))


def approx_popularity_quantiles_by_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median and 90th percentile of popularity per genre."""
    return sk.approx_popularity_quantiles_by_genre(tracks_rows(spark, data_dir))


def approx_heavy_artists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Artists credited on at least 1% of track-row credits, in one pass."""
    return sk.approx_heavy_artists(tracks_rows(spark, data_dir))


def approx_distinct_curators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct curators per playlist over complete snapshots."""
    return sk.approx_distinct_curators(history_rows(spark, data_dir))


def active_curators_by_genre(spark: SparkSession, data_dir: str, table: str = "genre_curator_days") -> DataFrame:
    """Approximate users active in a genre over the last 28 days, for every day, from stored daily sketches."""
    return sk.active_curators(materialize(sk.daily_curators(tracks_rows(spark, data_dir)), table))


def sample_tracks_by_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    """A seeded ten-percent sample of distinct tracks per genre."""
    return sk.sample_tracks_by_genre(tracks_rows(spark, data_dir))


def popularity_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Popularity learned from the release feed, for its held-out rows and for tracks without one."""
    return ml.popularity_model(ml.release_features(read_input(spark, data_dir, "release_feed")),
                               ml.track_features(tracks_rows(spark, data_dir)))


# ---------------------------------------------------------------- collaboration graph

def _credits(spark: SparkSession, data_dir: str) -> DataFrame:
    """The distinct credits of both feeds, as a plan: all that collaborations and track counts depend on.

    De-duplicated feed by feed in these columns alone, so that whole rows are neither made nor shuffled.
    """
    feeds = (historic_rows(spark, data_dir), live_rows(spark, data_dir))
    return union_all(*(feed.select("track_uri", "track_name", "artist_names").distinct() for feed in feeds))


def _edges(credits: DataFrame) -> DataFrame:
    """The collaboration edges, stored once so every iteration reads them from storage."""
    return materialize(marts.artist_collaborations(credits), "artist_collaborations")


def artist_collab_degree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collaborators and shared tracks per artist."""
    return rp.artist_collab_degree(_edges(_credits(spark, data_dir)))


def artist_collab_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Connected components of the collaboration graph."""
    return gr.connected_components(_edges(_credits(spark, data_dir)))


def artist_collab_pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weighted PageRank of artists."""
    return gr.pagerank(_edges(_credits(spark, data_dir)))


def artist_collab_kcore(spark: SparkSession, data_dir: str) -> DataFrame:
    """Core number of every artist."""
    return gr.core_numbers(_edges(_credits(spark, data_dir)))


def artist_collab_hops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collaboration distance from the artist with the most distinct tracks."""
    credits = materialize(_credits(spark, data_dir), "track_credits")
    top = marts.top_artists_by_tracks(credits, 1).collect()
    edges = _edges(credits)
    if not top:
        return edges.sparkSession.createDataFrame([], "artist_name string, hops int")
    return gr.hops_from(edges, top[0]["artist_name"])


def genre_propagation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Genres for artists without any, propagated from collaborators until stable."""
    edges = _edges(_credits(spark, data_dir))
    known = gr.known_artist_genres(read_input(spark, data_dir, "artist_profiles"))
    return gr.propagate_genres(edges, known)


# ---------------------------------------------------------------- streaming

#: Size of the files that a stream takes into one batch; what has landed beyond it waits for the next.
BATCH_BYTES = 1 << 30


def _stream(spark: SparkSession, data_dir: str, name: str, schema) -> DataFrame:
    """A stream over the Parquet files of one input table, which is a file or a folder of part files.

    A batch takes files up to ``BATCH_BYTES``, as each one has a fixed cost however few rows it brings.
    """
    # Written as a pattern, the path may name either.
    return (spark.readStream.schema(schema).option("maxBytesPerTrigger", BATCH_BYTES)
            .parquet(f"{data_dir.rstrip('/')}/{name}.parque[t]"))


def _stream_folder(spark: SparkSession, purpose: str, folder: str | None, tables: list[str]) -> str:
    """The folder of a stream's checkpoint; a stream that begins there starts from empty tables.

    With the folder of an earlier call the stream goes on where it ended.
    """
    folder = folder or new_run_dir(spark, purpose)
    try:
        spark.read.text(f"{folder}/checkpoint/metadata")
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        for name in tables:  # forget entries left by another stream
            drop_external_table(spark, name)
    return folder


def _latest(spark: SparkSession, table: str) -> DataFrame:
    """A table that a stream's own session may have replaced since this one last read it."""
    spark.catalog.refreshTable(table)
    return spark.table(table)


def _live_refresh(spark: SparkSession, data_dir: str, table: str, genre_table: str, folder: str | None) -> None:
    from trackmart.schemas import MANIFEST_SCHEMA
    from trackmart.streaming.snapshots import refresh_live_snapshots

    run = _stream_folder(spark, "stream_live", folder, [
        table, f"{table}_published", f"{table}_published_next", f"{table}_by_playlist", genre_table])
    manifests = _stream(spark, data_dir, "snapshot_manifests", MANIFEST_SCHEMA)
    query = refresh_live_snapshots(
        manifests,
        pages=lambda: read_input(spark, data_dir, "playlist_pages"),
        artists=lambda: read_input(spark, data_dir, "artist_profiles"),
        albums=lambda: read_input(spark, data_dir, "album_details"),
        checkpoint=f"{run}/checkpoint",
        table=table,
        published_table=f"{table}_published",
        derived={genre_table: marts.genre_summary},
        page_tracks=lambda: _page_tracks(spark, data_dir),
    )
    query.awaitTermination()


def stream_live_snapshots(spark: SparkSession, data_dir: str, table: str = "live_streamed",
                          folder: str | None = None) -> DataFrame:
    """Run the manifest-driven live refresh over every manifest not read yet; return the live table."""
    _live_refresh(spark, data_dir, table, f"{table}_genre_summary", folder)
    return _latest(spark, table)


def stream_live_genre_summary(spark: SparkSession, data_dir: str,
                              table: str = "live_streamed", folder: str | None = None) -> DataFrame:
    """Run the live refresh and return the genre summary it keeps current."""
    _live_refresh(spark, data_dir, table, f"{table}_genre_summary", folder)
    return _latest(spark, f"{table}_genre_summary")


def hourly_live_refresh(spark: SparkSession, data_dir: str, table: str = "live_hourly", folder: str | None = None) -> DataFrame:
    """Refresh the live table by hourly runs over all manifests; return the log of what each run published.

    With the ``folder`` of an earlier call the refresh goes on where that one ended.
    """
    from trackmart.schemas import MANIFEST_SCHEMA
    from trackmart.streaming.hourly import HourlyRefresh

    tables = ("playlist_pages", "artist_profiles", "album_details")
    refresh = HourlyRefresh(spark, folder or new_run_dir(spark, "hourly_refresh"),
                            *(lambda name=name: read_input(spark, data_dir, name) for name in tables), table=table,
                            page_tracks=lambda: _page_tracks(spark, data_dir))
    refresh.start(_stream(spark, data_dir, "snapshot_manifests", MANIFEST_SCHEMA)).awaitTermination()
    refresh.finish()
    return refresh.log()


def daily_mart_refresh(spark: SparkSession, data_dir: str, database: str | None = None, folder: str | None = None) -> DataFrame:
    """Refresh all marts by daily runs over all manifests; return the log of how each genre moved.

    The marts are the tables of ``build_marts``.  With the ``folder`` of an
    earlier call the refresh goes on where that one ended.
    """
    from trackmart.schemas import MANIFEST_SCHEMA
    from trackmart.streaming.daily import DailyMartRefresh

    tables = ("playlist_pages", "artist_profiles", "album_details")
    refresh = DailyMartRefresh(spark, folder or new_run_dir(spark, "daily_refresh"), lambda: historic_rows(spark, data_dir),
                               *(lambda name=name: read_input(spark, data_dir, name) for name in tables), database=database,
                               page_tracks=lambda: _page_tracks(spark, data_dir))
    refresh.start(_stream(spark, data_dir, "snapshot_manifests", MANIFEST_SCHEMA)).awaitTermination()
    refresh.finish()
    return refresh.log()


def stream_export_ingest(spark: SparkSession, data_dir: str, table: str = "historic_streamed",
                         folder: str | None = None) -> DataFrame:
    """Ingest export files as they land, appending new distinct records; return the table."""
    from trackmart.schemas import EXPORT_LINE_SCHEMA
    from trackmart.streaming.exports import ingest_export_stream, stored_records

    run = _stream_folder(spark, "stream_exports", folder, [table])
    lines = _stream(spark, data_dir, "export_lines", EXPORT_LINE_SCHEMA)
    query = ingest_export_stream(lines, f"{run}/table", f"{run}/quarantine", f"{run}/checkpoint", table,
                                 header_lines=lambda: _lines(spark, data_dir).where("line_no = 1"))
    query.awaitTermination()
    return stored_records(spark, f"{run}/table")


def stream_hourly_additions(spark: SparkSession, data_dir: str, table: str = "hourly_additions",
                            folder: str | None = None) -> DataFrame:
    """Streaming count of distinct playlist additions per UTC hour; return the final table."""
    from trackmart.schemas import PAGE_SCHEMA
    from trackmart.streaming.additions import hourly_additions_stream

    run = _stream_folder(spark, "stream_additions", folder, [table])
    pages = _stream(spark, data_dir, "playlist_pages", PAGE_SCHEMA)
    hourly_additions_stream(pages, f"{run}/checkpoint", table).awaitTermination()
    return _latest(spark, table)


def genre_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top three inferred genres for artists whose profile lists none."""
    from trackmart.plans.inference import infer_genres

    tracks = materialize(tracks_rows(spark, data_dir).select("track_uri", "track_name", "artist_names", "label"),
                         "genre_inference_tracks")
    edges = marts.artist_collaborations(tracks)
    return infer_genres(read_input(spark, data_dir, "artist_profiles"), tracks, edges,
                        history_rows(spark, data_dir))


def label_genre_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Genre mix of every label: rows, distinct tracks and share of the label's rows."""
    return rp.label_genre_mix(tracks_rows(spark, data_dir))
