-- needs: tracks
SELECT h.track_uri, h.historic_rows, l.live_rows, h.historic_avg, l.live_avg, l.live_avg - h.historic_avg AS drift
FROM (SELECT track_uri, count(*) AS historic_rows, avg(popularity) AS historic_avg
      FROM historic WHERE track_uri IS NOT NULL GROUP BY track_uri) h
JOIN (SELECT track_uri, count(*) AS live_rows, avg(popularity) AS live_avg
      FROM live WHERE track_uri IS NOT NULL GROUP BY track_uri) l USING (track_uri)
