-- needs: historic
SELECT line_id, fixed AS value FROM h_fixed
