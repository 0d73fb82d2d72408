-- needs: tracks
SELECT feed, CAST(date_trunc('month', added_at) AS DATE) AS month, count(*) AS additions,
       count(DISTINCT added_by) AS curators, count(DISTINCT track_uri) AS tracks
FROM (SELECT 'historic' AS feed, added_at, added_by, track_uri FROM historic
      UNION ALL SELECT 'live', added_at, added_by, track_uri FROM live)
WHERE added_at IS NOT NULL GROUP BY 1, 2
