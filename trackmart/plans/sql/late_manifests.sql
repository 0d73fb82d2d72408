WITH first AS (
    SELECT snapshot_id, playlist_id, min(written_at) AS written_at
    FROM snapshot_manifests GROUP BY snapshot_id, playlist_id
),
judged AS (
    SELECT f.snapshot_id, f.playlist_id, f.written_at,
           (SELECT max(o.snapshot_id) FROM first o
             WHERE o.playlist_id = f.playlist_id AND o.written_at <= f.written_at) AS newer_snapshot_id
    FROM first f
)
SELECT j.snapshot_id, j.playlist_id, j.newer_snapshot_id,
       CAST(floor((epoch_us(j.written_at) - epoch_us(n.written_at)) / 1000000.0) AS BIGINT) AS delay_seconds
FROM judged j JOIN first n ON n.playlist_id = j.playlist_id AND n.snapshot_id = j.newer_snapshot_id
WHERE j.newer_snapshot_id > j.snapshot_id
