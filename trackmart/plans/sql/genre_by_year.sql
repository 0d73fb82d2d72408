-- needs: tracks
SELECT CAST(year(t.release_date) AS BIGINT) AS release_year, g.genre, count(*) AS total_tracks,
       avg(t.popularity) AS avg_popularity
FROM tracks t, unnest(list_transform(string_split(t.artist_genres, ','), lambda x: trim(x, ' '))) AS g(genre)
WHERE t.release_date IS NOT NULL
GROUP BY 1, 2
ORDER BY release_year, total_tracks DESC, g.genre
