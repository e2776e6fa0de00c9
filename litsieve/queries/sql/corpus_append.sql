SELECT * FROM stored_corpus ANTI JOIN deliveries USING (pmid)
UNION ALL
SELECT * EXCLUDE (record_id, run_id, score) FROM scored WHERE prediction = 'Relevant'
