-- needs: tracks
SELECT a.artist_name, t.label, t.track_name, t.track_uri, t.release_date,
       CAST(len(t.arr) - 1 AS BIGINT) AS collaboration_count, count(*) AS track_count
FROM (SELECT *, list_transform(string_split(artist_names, ','), lambda x: trim(x, ' ')) AS arr
      FROM tracks WHERE artist_names IS NOT NULL) t,
     unnest(t.arr) AS a(artist_name)
GROUP BY 1, 2, 3, 4, 5, 6
ORDER BY a.artist_name, t.release_date DESC
