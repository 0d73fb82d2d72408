-- needs: tracks
SELECT g.genre, a.artist_name, t.track_name, t.popularity
FROM tracks t,
     unnest(list_transform(string_split(t.artist_names, ','), lambda x: trim(x, ' '))) AS a(artist_name),
     unnest(list_transform(string_split(t.artist_genres, ','), lambda x: trim(x, ' '))) AS g(genre)
