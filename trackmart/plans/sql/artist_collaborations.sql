-- needs: tracks
SELECT x.artist_name AS artist_a, y.artist_name AS artist_b,
       count(DISTINCT x.track_uri) AS collaboration_count,
       string_agg(DISTINCT x.track_name, ', ' ORDER BY x.track_name) AS track_names
FROM (SELECT DISTINCT t.track_uri, t.track_name, a.artist_name
      FROM tracks t, unnest(list_transform(string_split(t.artist_names, ','), lambda x: trim(x, ' '))) AS a(artist_name)
      WHERE t.track_uri IS NOT NULL) x
JOIN (SELECT DISTINCT t.track_uri, a.artist_name
      FROM tracks t, unnest(list_transform(string_split(t.artist_names, ','), lambda x: trim(x, ' '))) AS a(artist_name)
      WHERE t.track_uri IS NOT NULL) y
  ON x.track_uri = y.track_uri AND x.artist_name < y.artist_name
GROUP BY 1, 2
