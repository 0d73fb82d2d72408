-- needs: tracks
SELECT label, CAST(year(release_date) AS BIGINT) AS release_year, count(*) AS total_tracks,
       count(DISTINCT track_uri) AS distinct_tracks, avg(popularity) AS avg_popularity
FROM tracks WHERE label IS NOT NULL GROUP BY 1, 2
