l_complete AS (
    SELECT DISTINCT snapshot_id FROM snapshot_manifests
),
l_items AS (
    SELECT p.snapshot_id, p.playlist_id, p.page_no, unnest(p.items) AS item
    FROM playlist_pages p WHERE p.snapshot_id IN (SELECT snapshot_id FROM l_complete)
),
l_tracked AS (
    SELECT * FROM l_items WHERE item.track IS NOT NULL
),
l_current AS (
    SELECT playlist_id, max(snapshot_id) AS snapshot_id FROM l_tracked GROUP BY playlist_id
),
l_profiles AS (
    SELECT artist_id, any_value(genres) AS genres FROM artist_profiles GROUP BY artist_id
),
l_albums AS (
    SELECT album_id, any_value(label) AS label,
           any_value(CASE WHEN copyrights IS NULL THEN NULL
                          ELSE array_to_string(list_transform(copyrights, lambda c:
                                 coalesce(c.type, '') || ' ' || coalesce(c.text, '')), ', ') END) AS copyrights
    FROM album_details GROUP BY album_id
),
l_flat AS (
    SELECT snapshot_id, playlist_id,
           item.track.uri AS track_uri,
           item.track.name AS track_name,
           CASE WHEN item.track.artists IS NULL THEN NULL
                ELSE array_to_string(list_transform(item.track.artists, lambda a: a.uri), ', ') END AS artist_uri,
           CASE WHEN item.track.artists IS NULL THEN NULL
                ELSE array_to_string(list_transform(item.track.artists, lambda a: a.name), ', ') END AS artist_names,
           item.track.album.uri AS album_uri,
           item.track.album.name AS album_name,
           trim(item.track.album.release_date, ' ') AS rd,
           item.track.disc_number AS disk_number,
           item.track.track_number AS track_number,
           item.track.duration_ms / 60000.0 AS duration_min,
           item.track.explicit AS explicit,
           item.track.popularity AS popularity,
           item.track.external_ids.isrc AS isrc,
           item.added_by.id AS added_by,
           item.added_at AS added_text,
           list_transform(item.track.artists, lambda a: a.id) AS artist_ids,
           item.track.album.id AS album_id
    FROM l_tracked
),
l_genre_sets AS (
    SELECT c.artist_ids,
           array_to_string(list_sort(list_distinct(flatten(list(p.genres)))), ', ') AS artist_genres
    FROM (SELECT artist_ids, unnest(list_distinct(artist_ids)) AS artist_id
          FROM (SELECT DISTINCT artist_ids FROM l_flat WHERE artist_ids IS NOT NULL)) c
    JOIN l_profiles p USING (artist_id)
    GROUP BY c.artist_ids
),
l_rows AS (
    SELECT f.snapshot_id, f.playlist_id, f.track_uri, f.track_name, f.artist_uri, f.artist_names,
           f.album_uri, f.album_name,
           CASE WHEN regexp_full_match(d.rd2, '\d{4}-\d{2}-\d{2}') AND substr(d.rd2, 1, 4) <> '0000'
                THEN CAST(try_strptime(d.rd2, '%Y-%m-%d') AS DATE) END AS release_date,
           f.disk_number, f.track_number, f.duration_min, f.explicit, f.popularity, f.isrc, f.added_by,
           CASE WHEN regexp_full_match(f.added_text, '\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(Z|[+-]\d{2}:\d{2})?')
                THEN timezone('UTC', try_strptime(
                       substr(f.added_text, 1, 10) || 'T' || substr(f.added_text, 12, 8)
                       || CASE WHEN length(f.added_text) = 19 OR substr(f.added_text, 20) = 'Z' THEN '+00:00'
                               ELSE substr(f.added_text, 20) END,
                       '%Y-%m-%dT%H:%M:%S%z'))
           END AS added_at,
           coalesce(g.artist_genres, '') AS artist_genres,
           a.label, a.copyrights
    FROM l_flat f
    CROSS JOIN LATERAL (SELECT CASE WHEN length(f.rd) = 4 THEN f.rd || '-01-01'
                                    WHEN length(f.rd) = 7 THEN f.rd || '-01'
                                    ELSE f.rd END AS rd2) d
    LEFT JOIN l_genre_sets g ON g.artist_ids = f.artist_ids
    LEFT JOIN l_albums a ON a.album_id = f.album_id
)
