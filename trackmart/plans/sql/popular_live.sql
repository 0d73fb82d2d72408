-- needs: live
SELECT track_name, track_uri, popularity FROM live WHERE popularity > 50
