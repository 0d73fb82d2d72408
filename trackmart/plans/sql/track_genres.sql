-- needs: tracks
SELECT DISTINCT t.track_name, g.final_genre
FROM tracks t, unnest(list_transform(string_split(t.artist_genres, ','), lambda x: trim(x, ' '))) AS g(final_genre)
WHERE g.final_genre <> ''
