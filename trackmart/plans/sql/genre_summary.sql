-- needs: tracks
SELECT g.genre, count(*) AS total_tracks, avg(t.popularity) AS avg_popularity
FROM tracks t, unnest(list_transform(string_split(t.artist_genres, ','), lambda x: trim(x, ' '))) AS g(genre)
GROUP BY g.genre
ORDER BY total_tracks DESC, g.genre
