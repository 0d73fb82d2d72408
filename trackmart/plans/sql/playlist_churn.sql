-- needs: history
, snaps AS (
    SELECT playlist_id, snapshot_id,
           lag(snapshot_id) OVER (PARTITION BY playlist_id ORDER BY snapshot_id) AS previous_snapshot_id
    FROM (SELECT DISTINCT playlist_id, snapshot_id FROM history)
),
st AS (SELECT DISTINCT playlist_id, snapshot_id, track_uri FROM history WHERE track_uri IS NOT NULL),
diff AS (
    SELECT s.playlist_id, 'added' AS change
    FROM snaps s JOIN st l ON l.playlist_id = s.playlist_id AND l.snapshot_id = s.snapshot_id
    WHERE s.previous_snapshot_id IS NOT NULL
      AND NOT EXISTS (SELECT 1 FROM st e WHERE e.playlist_id = s.playlist_id
                      AND e.snapshot_id = s.previous_snapshot_id AND e.track_uri = l.track_uri)
    UNION ALL
    SELECT s.playlist_id, 'removed'
    FROM snaps s JOIN st e ON e.playlist_id = s.playlist_id AND e.snapshot_id = s.previous_snapshot_id
    WHERE NOT EXISTS (SELECT 1 FROM st l WHERE l.playlist_id = s.playlist_id
                      AND l.snapshot_id = s.snapshot_id AND l.track_uri = e.track_uri)
),
per AS (SELECT playlist_id, count(DISTINCT snapshot_id) AS snapshots, max(snapshot_id) AS latest
        FROM history GROUP BY playlist_id)
SELECT p.playlist_id, p.snapshots,
       (SELECT count(DISTINCT h.track_uri) FROM history h
         WHERE h.playlist_id = p.playlist_id AND h.snapshot_id = p.latest) AS current_tracks,
       (SELECT count(*) FROM diff d WHERE d.playlist_id = p.playlist_id AND d.change = 'added') AS added,
       (SELECT count(*) FROM diff d WHERE d.playlist_id = p.playlist_id AND d.change = 'removed') AS removed
FROM per p
