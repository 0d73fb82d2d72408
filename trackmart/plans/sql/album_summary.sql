-- needs: tracks
SELECT album_uri, count(*) AS rows, count(DISTINCT track_uri) AS tracks, avg(popularity) AS avg_popularity,
       string_agg(DISTINCT label, ' | ' ORDER BY label) AS labels
FROM tracks WHERE album_uri IS NOT NULL GROUP BY album_uri
