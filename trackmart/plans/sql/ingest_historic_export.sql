-- needs: historic
SELECT * FROM historic
