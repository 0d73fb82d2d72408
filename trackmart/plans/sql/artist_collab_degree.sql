-- needs: tracks
SELECT artist_name, count(*) AS collaborators, CAST(sum(collaboration_count) AS BIGINT) AS shared_tracks
FROM (SELECT artist_a AS artist_name, collaboration_count FROM (
        SELECT x.artist_name AS artist_a, y.artist_name AS artist_b, count(DISTINCT x.track_uri) AS collaboration_count
        FROM (SELECT DISTINCT t.track_uri, a.artist_name
              FROM tracks t, unnest(list_transform(string_split(t.artist_names, ','), lambda x: trim(x, ' '))) AS a(artist_name)
              WHERE t.track_uri IS NOT NULL) x
        JOIN (SELECT DISTINCT t.track_uri, a.artist_name
              FROM tracks t, unnest(list_transform(string_split(t.artist_names, ','), lambda x: trim(x, ' '))) AS a(artist_name)
              WHERE t.track_uri IS NOT NULL) y
          ON x.track_uri = y.track_uri AND x.artist_name < y.artist_name
        GROUP BY 1, 2) e
      UNION ALL
      SELECT artist_b, collaboration_count FROM (
        SELECT x.artist_name AS artist_a, y.artist_name AS artist_b, count(DISTINCT x.track_uri) AS collaboration_count
        FROM (SELECT DISTINCT t.track_uri, a.artist_name
              FROM tracks t, unnest(list_transform(string_split(t.artist_names, ','), lambda x: trim(x, ' '))) AS a(artist_name)
              WHERE t.track_uri IS NOT NULL) x
        JOIN (SELECT DISTINCT t.track_uri, a.artist_name
              FROM tracks t, unnest(list_transform(string_split(t.artist_names, ','), lambda x: trim(x, ' '))) AS a(artist_name)
              WHERE t.track_uri IS NOT NULL) y
          ON x.track_uri = y.track_uri AND x.artist_name < y.artist_name
        GROUP BY 1, 2) e)
GROUP BY artist_name
