-- needs: historic history
, announced AS (
    SELECT snapshot_id, min(date_trunc('day', written_at)) + INTERVAL 1 DAY AS refreshed_at FROM snapshot_manifests GROUP BY ALL
), newest AS (
    SELECT playlist_id, refreshed_at, max(snapshot_id) AS snapshot_id
    FROM announced JOIN (SELECT DISTINCT snapshot_id, playlist_id FROM history) USING (snapshot_id) GROUP BY ALL
), published AS (
    SELECT * FROM newest n WHERE NOT EXISTS (
        FROM newest e WHERE e.playlist_id = n.playlist_id AND e.refreshed_at < n.refreshed_at AND e.snapshot_id >= n.snapshot_id)
), spans AS (
    SELECT *, lead(refreshed_at) OVER (PARTITION BY playlist_id ORDER BY refreshed_at) AS until FROM published
), runs AS (
    SELECT refreshed_at, row_number() OVER (ORDER BY refreshed_at) AS run FROM (SELECT DISTINCT refreshed_at FROM published)
), listed AS (
    SELECT DISTINCT run, h.* EXCLUDE (snapshot_id, playlist_id)
    FROM runs r JOIN spans s ON s.refreshed_at <= r.refreshed_at AND (until IS NULL OR r.refreshed_at < until)
    JOIN history h USING (playlist_id, snapshot_id)
), tracks AS (
    SELECT run, artist_genres, popularity FROM listed
    UNION ALL SELECT run, artist_genres, popularity FROM historic, (SELECT 0 AS run UNION ALL SELECT run FROM runs)
), genres AS (
    SELECT run, g.genre, count(*) AS total_tracks, avg(popularity) AS avg_popularity
    FROM tracks, unnest(list_transform(string_split(artist_genres, ','), lambda x: trim(x, ' '))) AS g(genre) GROUP BY ALL
), compared AS (
    SELECT coalesce(a.run, b.run + 1) AS run, coalesce(a.genre, b.genre) AS genre, coalesce(a.total_tracks, 0) AS total_tracks,
           a.avg_popularity, coalesce(b.total_tracks, 0) AS previous_total_tracks, b.avg_popularity AS previous_avg
    FROM genres a FULL JOIN genres b ON a.genre = b.genre AND a.run = b.run + 1
)
SELECT refreshed_at, genre, total_tracks, avg_popularity, previous_total_tracks
FROM compared JOIN runs USING (run)
WHERE total_tracks <> previous_total_tracks OR avg_popularity IS DISTINCT FROM previous_avg
