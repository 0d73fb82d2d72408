-- needs: historic
, pairs AS (
    SELECT r.release_date AS raw, c.release_date IS NULL AS bad, 'release_date' AS column_name
    FROM h_raw r JOIN h_records c USING (line_id)
    UNION ALL SELECT r.disk_number, c.disk_number IS NULL, 'disk_number' FROM h_raw r JOIN h_records c USING (line_id)
    UNION ALL SELECT r.track_number, c.track_number IS NULL, 'track_number' FROM h_raw r JOIN h_records c USING (line_id)
    UNION ALL SELECT r.duration_min, c.duration_min IS NULL, 'duration_min' FROM h_raw r JOIN h_records c USING (line_id)
    UNION ALL SELECT r.explicit, c.explicit IS NULL, 'explicit' FROM h_raw r JOIN h_records c USING (line_id)
    UNION ALL SELECT r.popularity, c.popularity IS NULL, 'popularity' FROM h_raw r JOIN h_records c USING (line_id)
    UNION ALL SELECT r.added_at, c.added_at IS NULL, 'added_at' FROM h_raw r JOIN h_records c USING (line_id)
),
names AS (SELECT unnest(['release_date', 'disk_number', 'track_number', 'duration_min', 'explicit',
                         'popularity', 'added_at']) AS column_name)
SELECT n.column_name,
       count(p.raw) FILTER (WHERE p.raw IS NOT NULL AND p.raw <> '') AS non_empty,
       count(p.raw) FILTER (WHERE p.raw IS NOT NULL AND p.raw <> '' AND p.bad) AS rejected
FROM names n LEFT JOIN pairs p USING (column_name)
GROUP BY n.column_name
