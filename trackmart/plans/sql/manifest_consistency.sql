SELECT m.snapshot_id, m.page_count, m.item_count,
       coalesce(p.landed_pages, 0) AS landed_pages, coalesce(p.landed_items, 0) AS landed_items,
       coalesce(p.landed_pages, 0) = m.page_count AND coalesce(p.landed_items, 0) = m.item_count AS matches
FROM (SELECT DISTINCT snapshot_id, page_count, item_count FROM snapshot_manifests) m
LEFT JOIN (SELECT snapshot_id, count(*) AS landed_pages, CAST(sum(items) AS BIGINT) AS landed_items
           FROM (SELECT snapshot_id, page_no, max(len(items)) AS items FROM playlist_pages GROUP BY 1, 2)
           GROUP BY snapshot_id) p USING (snapshot_id)
