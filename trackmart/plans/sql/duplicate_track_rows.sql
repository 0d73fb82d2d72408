-- needs: tracks
SELECT *, count(*) AS copies FROM tracks GROUP BY ALL HAVING count(*) >= 2
