SELECT snapshot_id, max(playlist_id) AS playlist_id, count(*) AS pages_landed,
       CAST(sum(items) AS BIGINT) AS items_landed,
       timezone('UTC', min(first_fetch)) AS first_fetch, timezone('UTC', max(last_fetch)) AS last_fetch
FROM (SELECT snapshot_id, page_no, max(playlist_id) AS playlist_id, max(len(items)) AS items,
             min(fetched_at) AS first_fetch, max(fetched_at) AS last_fetch
      FROM playlist_pages
      WHERE snapshot_id NOT IN (SELECT snapshot_id FROM snapshot_manifests)
      GROUP BY snapshot_id, page_no)
GROUP BY snapshot_id
