-- needs: tracks
SELECT artist_names, count(DISTINCT track_uri) AS track_count FROM tracks GROUP BY artist_names
