-- needs: historic
SELECT line_id, source_file, line_no, value FROM h_classified WHERE status = 'quarantined'
