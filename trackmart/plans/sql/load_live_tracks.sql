-- needs: live
SELECT * FROM live
