-- needs: tracks
SELECT track_uri, artist_uri, artist_names,
       CAST(len(string_split(artist_uri, ',')) AS INTEGER) AS uri_count,
       CAST(len(string_split(artist_names, ',')) AS INTEGER) AS name_count,
       count(*) AS rows
FROM tracks
WHERE artist_uri IS NOT NULL AND artist_names IS NOT NULL
  AND len(string_split(artist_uri, ',')) <> len(string_split(artist_names, ','))
GROUP BY 1, 2, 3, 4, 5
