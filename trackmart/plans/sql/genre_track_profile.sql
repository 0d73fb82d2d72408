-- needs: tracks
SELECT g.genre, count(*) AS occurrences, count(DISTINCT t.track_uri) AS distinct_tracks,
       avg(t.duration_min) AS avg_duration_min,
       CASE WHEN count(t.explicit) = 0 THEN NULL
            ELSE CAST(count(*) FILTER (WHERE t.explicit) AS DOUBLE) / count(t.explicit) END AS explicit_share
FROM tracks t, unnest(list_transform(string_split(t.artist_genres, ','), lambda x: trim(x, ' '))) AS g(genre)
GROUP BY g.genre
