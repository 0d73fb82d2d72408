-- needs: history
SELECT h.track_uri, count(DISTINCT h.playlist_id) AS playlists, count(*) AS listings
FROM history h JOIN l_current c USING (playlist_id, snapshot_id)
GROUP BY h.track_uri
