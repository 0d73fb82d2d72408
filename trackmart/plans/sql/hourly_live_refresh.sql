-- needs: live_items
, announced AS (
    SELECT snapshot_id, min(date_trunc('hour', written_at)) + INTERVAL 1 HOUR AS refreshed_at FROM snapshot_manifests GROUP BY ALL
), held AS (
    SELECT snapshot_id, playlist_id, count(DISTINCT item.track.uri) AS tracks FROM l_tracked GROUP BY ALL
), newest AS (
    SELECT playlist_id, refreshed_at, max(snapshot_id) AS snapshot_id, arg_max(tracks, snapshot_id) AS tracks
    FROM announced JOIN held USING (snapshot_id) GROUP BY ALL
)
SELECT refreshed_at, playlist_id, snapshot_id, replaced_snapshot_id, tracks
FROM (SELECT *, max(snapshot_id) OVER (PARTITION BY playlist_id ORDER BY refreshed_at ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
             AS replaced_snapshot_id FROM newest)
WHERE replaced_snapshot_id IS NULL OR snapshot_id > replaced_snapshot_id
