-- needs: tracks
SELECT isrc, count(DISTINCT track_uri) AS track_uris,
       string_agg(DISTINCT track_uri, ', ' ORDER BY track_uri) AS track_uri_list
FROM tracks WHERE isrc IS NOT NULL AND isrc <> '' AND track_uri IS NOT NULL
GROUP BY isrc HAVING count(DISTINCT track_uri) >= 2
