-- needs: tracks
SELECT artist_names, avg(popularity) AS avg_popularity FROM tracks GROUP BY artist_names
