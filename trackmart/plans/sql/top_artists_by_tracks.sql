-- needs: tracks
SELECT a.artist_name, count(DISTINCT t.track_uri) AS track_count
FROM tracks t, unnest(list_transform(string_split(t.artist_names, ','), lambda x: trim(x, ' '))) AS a(artist_name)
GROUP BY a.artist_name ORDER BY track_count DESC, a.artist_name LIMIT 20
