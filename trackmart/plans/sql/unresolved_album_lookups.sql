SELECT album_id, count(*) AS items, count(DISTINCT snapshot_id) AS snapshots
FROM (SELECT p.snapshot_id, p.item.track.album.id AS album_id
      FROM (SELECT snapshot_id, unnest(items) AS item FROM playlist_pages
            WHERE snapshot_id IN (SELECT snapshot_id FROM snapshot_manifests)) p
      WHERE p.item.track IS NOT NULL) c
WHERE album_id IS NOT NULL AND album_id NOT IN (SELECT album_id FROM album_details)
GROUP BY album_id
