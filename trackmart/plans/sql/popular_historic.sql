-- needs: historic
SELECT track_name, track_uri, popularity FROM historic WHERE popularity > 50
