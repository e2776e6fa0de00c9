SELECT run_id, pmid,
    CASE WHEN rows_before > 0 AND rows_after > 0 THEN 'replaced' WHEN rows_after > 0 THEN 'inserted'
        WHEN rows_before > 0 THEN 'removed' ELSE 'ignored' END AS outcome,
    rows_before, rows_after
FROM merge_steps
