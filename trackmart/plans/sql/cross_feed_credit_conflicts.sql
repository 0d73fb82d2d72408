-- needs: tracks
SELECT track_uri, count(DISTINCT credit_set) AS credit_sets, count(*) AS rows
FROM (SELECT track_uri,
             list_sort(list_distinct(list_transform(string_split(artist_uri, ','), lambda x: trim(x, ' ')))) AS credit_set
      FROM tracks WHERE track_uri IS NOT NULL AND artist_uri IS NOT NULL)
GROUP BY track_uri HAVING count(DISTINCT credit_set) >= 2
