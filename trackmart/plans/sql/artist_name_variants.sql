-- needs: tracks
SELECT artist_uri, count(*) AS names, string_agg(name, ' | ' ORDER BY name) AS name_list
FROM (SELECT DISTINCT p.u[p.i] AS artist_uri, p.n[p.i] AS name
      FROM (SELECT u, n, unnest(range(1, len(u) + 1)) AS i
            FROM (SELECT list_transform(string_split(artist_uri, ','), lambda x: trim(x, ' ')) AS u,
                         list_transform(string_split(artist_names, ','), lambda x: trim(x, ' ')) AS n
                  FROM tracks WHERE artist_uri IS NOT NULL AND artist_names IS NOT NULL)
            WHERE len(u) = len(n)) p)
GROUP BY artist_uri HAVING count(*) >= 2
