-- needs: tracks
SELECT l.label, coalesce(a.artists, 0) AS artists, l.tracks
FROM (SELECT label, count(DISTINCT track_uri) AS tracks FROM tracks WHERE label IS NOT NULL GROUP BY label) l
LEFT JOIN (SELECT t.label, count(DISTINCT a.artist_name) AS artists
           FROM tracks t, unnest(list_transform(string_split(t.artist_names, ','), lambda x: trim(x, ' '))) AS a(artist_name)
           WHERE t.label IS NOT NULL GROUP BY t.label) a USING (label)
