-- needs: tracks
SELECT genre, CAST(rank AS INTEGER) AS rank, track_uri, popularity
FROM (SELECT genre, track_uri, popularity,
             row_number() OVER (PARTITION BY genre ORDER BY popularity DESC, track_uri) AS rank
      FROM (SELECT g.genre, t.track_uri, max(t.popularity) AS popularity
            FROM tracks t, unnest(list_transform(string_split(t.artist_genres, ','), lambda x: trim(x, ' '))) AS g(genre)
            WHERE t.track_uri IS NOT NULL AND g.genre <> ''
            GROUP BY 1, 2 HAVING max(t.popularity) IS NOT NULL))
WHERE rank <= 10
