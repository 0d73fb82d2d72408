-- needs: tracks
SELECT label, count(*) AS total_tracks, avg(popularity) AS avg_popularity
FROM tracks WHERE label IS NOT NULL
GROUP BY label ORDER BY total_tracks DESC, label LIMIT 20
