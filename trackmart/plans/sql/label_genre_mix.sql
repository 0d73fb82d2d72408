-- needs: tracks
SELECT m.label, m.genre, m.rows, m.tracks, CAST(m.rows AS DOUBLE) / l.label_rows AS share
FROM (SELECT t.label, g.genre, count(*) AS rows, count(DISTINCT t.track_uri) AS tracks
      FROM tracks t, unnest(list_transform(string_split(t.artist_genres, ','), lambda x: trim(x, ' '))) AS g(genre)
      WHERE t.label IS NOT NULL GROUP BY 1, 2) m
JOIN (SELECT label, count(*) AS label_rows FROM tracks WHERE label IS NOT NULL GROUP BY label) l USING (label)
