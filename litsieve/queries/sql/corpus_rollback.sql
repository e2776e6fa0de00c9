WITH applied AS (
    FROM scored WHERE run_id IN (SELECT run_id FROM run_log WHERE run_status = 'done' AND as_of <= DATE '2024-03-31')
    QUALIFY pmid IS NULL OR run_id = max(run_id) OVER (PARTITION BY pmid)
)
SELECT *, NULL::BIGINT AS run_id FROM stored_corpus ANTI JOIN applied USING (pmid)
UNION ALL BY NAME
SELECT * EXCLUDE (record_id, score) FROM applied WHERE prediction = 'Relevant'
