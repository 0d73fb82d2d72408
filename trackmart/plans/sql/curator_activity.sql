-- needs: tracks
SELECT added_by, count(*) AS rows, count(DISTINCT track_uri) AS distinct_tracks,
       min(added_at) AS first_added, max(added_at) AS last_added
FROM tracks WHERE added_by IS NOT NULL GROUP BY added_by
