-- needs: tracks
SELECT genre_a, genre_b, count(DISTINCT track_uri) AS tracks
FROM (SELECT track_uri, g[i] AS genre_a, g[j] AS genre_b
      FROM (SELECT track_uri, g, i, unnest(range(i + 1, len(g) + 1)) AS j
            FROM (SELECT track_uri, g, unnest(range(1, len(g) + 1)) AS i
                  FROM (SELECT track_uri,
                               list_sort(list_distinct(list_filter(list_transform(string_split(artist_genres, ','),
                                   lambda x: trim(x, ' ')), lambda x: x <> ''))) AS g
                        FROM tracks WHERE track_uri IS NOT NULL))))
GROUP BY 1, 2
