SELECT * EXCLUDE (record_id, run_id, score) FROM scored WHERE prediction = 'Relevant'
