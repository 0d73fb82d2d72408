SELECT time_bucket(INTERVAL 1 HOUR, added_at) AS window_start, count(*) AS additions
FROM (SELECT DISTINCT playlist_id, uri, added_at FROM (
        SELECT p.playlist_id, p.item.track.uri AS uri,
               CASE WHEN regexp_full_match(p.item.added_at, '\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(Z|[+-]\d{2}:\d{2})?')
                    THEN timezone('UTC', try_strptime(
                           substr(p.item.added_at, 1, 10) || 'T' || substr(p.item.added_at, 12, 8)
                           || CASE WHEN length(p.item.added_at) = 19 OR substr(p.item.added_at, 20) = 'Z' THEN '+00:00'
                                   ELSE substr(p.item.added_at, 20) END,
                           '%Y-%m-%dT%H:%M:%S%z'))
               END AS added_at
        FROM (SELECT playlist_id, unnest(items) AS item FROM playlist_pages) p
        WHERE p.item.track IS NOT NULL)
      WHERE added_at IS NOT NULL)
GROUP BY 1
