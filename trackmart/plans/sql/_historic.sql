h_header AS (
    SELECT source_file, value AS header,
           list_transform(regexp_extract_all(',' || value, ',("(?:[^"]|"")*"|[^",]*)', 1),
                          lambda f: CASE WHEN starts_with(f, '"') THEN replace(f[2:-2], '""', '"') ELSE f END) AS names
    FROM export_lines WHERE line_no = 1
),
h_fixed AS (
    SELECT l.line_id, l.source_file, l.line_no, l.value, h.header, h.names,
           CASE WHEN regexp_full_match(l.value, '(?:"(?:[^"]|"")*"|[^",]*)(?:,(?:"(?:[^"]|"")*"|[^",]*))*')
                THEN l.value
                ELSE array_to_string(list_transform(range(1, length(l.value) + 1), lambda i:
                       CASE WHEN substr(l.value, i, 1) = '"' AND i > 1 AND i < length(l.value)
                                 AND substr(l.value, i - 1, 1) <> ',' AND substr(l.value, i + 1, 1) <> ','
                            THEN '' ELSE substr(l.value, i, 1) END), '')
           END AS fixed
    FROM export_lines l LEFT JOIN h_header h USING (source_file)
),
h_split AS (
    SELECT *,
           CASE WHEN regexp_full_match(fixed, '(?:"(?:[^"]|"")*"|[^",]*)(?:,(?:"(?:[^"]|"")*"|[^",]*))*')
                THEN list_transform(regexp_extract_all(',' || fixed, ',("(?:[^"]|"")*"|[^",]*)', 1),
                       lambda f: CASE WHEN starts_with(f, '"') THEN replace(f[2:-2], '""', '"') ELSE f END)
           END AS fields
    FROM h_fixed
),
h_classified AS (
    SELECT *,
           CASE WHEN value = header THEN 'header'
                WHEN fields IS NOT NULL AND len(fields) = len(names) THEN 'parsed'
                ELSE 'quarantined' END AS status
    FROM h_split
),
h_raw AS (
    SELECT line_id, source_file,
           trim(nullif(fields[list_position(names, 'Track URI')], ''), ' ') AS track_uri,
           trim(nullif(fields[list_position(names, 'Track Name')], ''), ' ') AS track_name,
           trim(nullif(fields[list_position(names, 'Artist URI(s)')], ''), ' ') AS artist_uri,
           trim(nullif(fields[list_position(names, 'Artist Name(s)')], ''), ' ') AS artist_names,
           trim(nullif(fields[list_position(names, 'Album URI')], ''), ' ') AS album_uri,
           trim(nullif(fields[list_position(names, 'Album Name')], ''), ' ') AS album_name,
           trim(nullif(fields[list_position(names, 'Album Release Date')], ''), ' ') AS release_date,
           trim(nullif(fields[list_position(names, 'Disc Number')], ''), ' ') AS disk_number,
           trim(nullif(fields[list_position(names, 'Track Number')], ''), ' ') AS track_number,
           trim(nullif(fields[list_position(names, 'Track Duration (ms)')], ''), ' ') AS duration_min,
           trim(nullif(fields[list_position(names, 'Explicit')], ''), ' ') AS explicit,
           trim(nullif(fields[list_position(names, 'Popularity')], ''), ' ') AS popularity,
           trim(nullif(fields[list_position(names, 'ISRC')], ''), ' ') AS isrc,
           trim(nullif(fields[list_position(names, 'Added By')], ''), ' ') AS added_by,
           trim(nullif(fields[list_position(names, 'Added At')], ''), ' ') AS added_at,
           trim(nullif(fields[list_position(names, 'Artist Genres')], ''), ' ') AS artist_genres,
           trim(nullif(fields[list_position(names, 'Label')], ''), ' ') AS label,
           trim(nullif(fields[list_position(names, 'Copyrights')], ''), ' ') AS copyrights
    FROM h_classified WHERE status = 'parsed'
),
h_typed AS (
    SELECT line_id, source_file,
           track_uri, track_name, artist_uri, artist_names, album_uri, album_name,
           CASE WHEN length(release_date) = 4 THEN release_date || '-01-01'
                WHEN length(release_date) = 7 THEN release_date || '-01'
                ELSE release_date END AS release_text,
           TRY_CAST(regexp_replace(disk_number, '[^0-9]', '', 'g') AS INTEGER) AS disk_number,
           TRY_CAST(regexp_replace(track_number, '[^0-9]', '', 'g') AS INTEGER) AS track_number,
           TRY_CAST(regexp_replace(duration_min, '[^0-9.]', '', 'g') AS DOUBLE) / 60000.0 AS duration_min,
           CASE explicit WHEN 'true' THEN true WHEN 'false' THEN false END AS explicit,
           TRY_CAST(regexp_replace(popularity, '[^0-9]', '', 'g') AS INTEGER) AS popularity,
           isrc, added_by,
           CASE WHEN regexp_full_match(added_at, '\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(Z|[+-]\d{2}:\d{2})?')
                THEN timezone('UTC', try_strptime(
                       substr(added_at, 1, 10) || 'T' || substr(added_at, 12, 8)
                       || CASE WHEN length(added_at) = 19 OR substr(added_at, 20) = 'Z' THEN '+00:00'
                               ELSE substr(added_at, 20) END,
                       '%Y-%m-%dT%H:%M:%S%z'))
           END AS added_at,
           artist_genres, label, copyrights
    FROM h_raw
),
h_records AS (
    SELECT line_id, source_file, track_uri, track_name, artist_uri, artist_names, album_uri, album_name,
           CASE WHEN regexp_full_match(release_text, '\d{4}-\d{2}-\d{2}') AND substr(release_text, 1, 4) <> '0000'
                THEN CAST(try_strptime(release_text, '%Y-%m-%d') AS DATE) END AS release_date,
           disk_number, track_number, duration_min, explicit, popularity, isrc, added_by, added_at,
           artist_genres, label, copyrights
    FROM h_typed
),
historic AS (
    SELECT DISTINCT track_uri, track_name, artist_uri, artist_names, album_uri, album_name, release_date,
           disk_number, track_number, duration_min, explicit, popularity, isrc, added_by, added_at,
           artist_genres, label, copyrights
    FROM h_records
)
