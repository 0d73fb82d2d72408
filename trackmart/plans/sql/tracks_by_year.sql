-- needs: tracks
SELECT CAST(year(release_date) AS BIGINT) AS release_year, count(*) AS total_tracks,
       avg(popularity) AS avg_popularity
FROM tracks GROUP BY 1 ORDER BY release_year NULLS FIRST
