-- needs: tracks
SELECT a.artist_name, min(t.release_date) AS first_release, max(t.release_date) AS last_release,
       count(DISTINCT t.track_uri) AS tracks, count(DISTINCT t.album_uri) AS albums
FROM tracks t, unnest(list_transform(string_split(t.artist_names, ','), lambda x: trim(x, ' '))) AS a(artist_name)
GROUP BY a.artist_name
