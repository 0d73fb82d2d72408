SELECT artist_id, count(*) AS items, count(DISTINCT snapshot_id) AS snapshots
FROM (SELECT p.snapshot_id, unnest(list_transform(p.item.track.artists, lambda a: a.id)) AS artist_id
      FROM (SELECT snapshot_id, unnest(items) AS item FROM playlist_pages
            WHERE snapshot_id IN (SELECT snapshot_id FROM snapshot_manifests)) p
      WHERE p.item.track IS NOT NULL) c
WHERE artist_id IS NULL OR artist_id NOT IN (SELECT artist_id FROM artist_profiles)
GROUP BY artist_id
