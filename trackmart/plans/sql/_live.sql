live AS (
    SELECT DISTINCT r.track_uri, r.track_name, r.artist_uri, r.artist_names, r.album_uri, r.album_name,
           r.release_date, r.disk_number, r.track_number, r.duration_min, r.explicit, r.popularity, r.isrc,
           r.added_by, r.added_at, r.artist_genres, r.label, r.copyrights
    FROM l_rows r JOIN l_current c USING (playlist_id, snapshot_id)
)
