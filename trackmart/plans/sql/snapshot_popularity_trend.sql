-- needs: history
, obs AS (SELECT snapshot_id, min(fetched_at) AS observed_at FROM playlist_pages GROUP BY snapshot_id),
per AS (
    SELECT h.track_uri, h.snapshot_id, o.observed_at, max(h.popularity) AS best, min(h.popularity) AS low
    FROM history h JOIN obs o USING (snapshot_id)
    WHERE h.popularity IS NOT NULL
    GROUP BY 1, 2, 3
)
SELECT track_uri, count(*) AS observations,
       arg_min(best, (observed_at, snapshot_id)) AS first_popularity,
       arg_max(best, (observed_at, snapshot_id)) AS last_popularity,
       min(low) AS min_popularity, max(best) AS max_popularity
FROM per GROUP BY track_uri
