WITH totals AS (
    SELECT run_id, as_of, run_status,
        coalesce(delivered, 0) AS delivered, coalesce(added, 0) AS added, coalesce(removed, 0)::BIGINT AS removed
    FROM run_log
    FULL JOIN (
        SELECT run_id, count(*) AS delivered, count(*) FILTER (prediction = 'Relevant') AS added
        FROM scored GROUP BY ALL
    ) USING (run_id)
    LEFT JOIN (SELECT run_id, sum(rows_before) AS removed FROM merge_steps GROUP BY ALL) USING (run_id)
)
SELECT *, ((SELECT count(*) FROM stored_corpus) + sum(added - removed) OVER (ORDER BY run_id))::BIGINT AS corpus_rows
FROM totals
