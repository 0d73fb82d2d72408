-- needs: tracks
SELECT * FROM tracks
