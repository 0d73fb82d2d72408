-- needs: historic
SELECT c.source_file, count(*) AS lines,
       count(*) FILTER (WHERE c.status = 'header') AS header_lines,
       count(*) FILTER (WHERE c.status = 'quarantined') AS quarantined,
       count(*) FILTER (WHERE c.status = 'parsed') AS parsed,
       coalesce(max(d.n), 0) AS distinct_records
FROM h_classified c
LEFT JOIN (SELECT source_file, count(*) AS n FROM (
             SELECT DISTINCT source_file, track_uri, track_name, artist_uri, artist_names, album_uri, album_name,
                    release_date, disk_number, track_number, duration_min, explicit, popularity, isrc, added_by,
                    added_at, artist_genres, label, copyrights
             FROM h_records) GROUP BY source_file) d USING (source_file)
GROUP BY c.source_file
