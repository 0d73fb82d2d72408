-- needs: tracks
SELECT g.genre, a.artist_name, t.track_name,
       avg(t.popularity) AS genre_popularity, max(t.popularity) AS track_popularity
FROM tracks t,
     unnest(list_transform(string_split(t.artist_names, ','), lambda x: trim(x, ' '))) AS a(artist_name),
     unnest(list_transform(string_split(t.artist_genres, ','), lambda x: trim(x, ' '))) AS g(genre)
GROUP BY g.genre, a.artist_name, t.track_name
ORDER BY g.genre, genre_popularity DESC
