WITH entries AS (
    SELECT DISTINCT pmid, NULL::BIGINT AS from_run FROM stored_corpus WHERE pmid IS NOT NULL
    UNION ALL
    SELECT pmid, run_id FROM merge_steps WHERE rows_before = 0 AND rows_after > 0
),
stays AS (
    SELECT *, (
        SELECT min(run_id) FROM merge_steps AS step
        WHERE step.pmid = entries.pmid AND rows_after = 0 AND coalesce(run_id > from_run, true)
    ) AS to_run
    FROM entries
)
SELECT pmid, (row_number() OVER (PARTITION BY pmid ORDER BY from_run NULLS FIRST))::INTEGER AS stay, from_run, to_run, (
    SELECT count(*) FROM merge_steps AS step
    WHERE step.pmid = stays.pmid AND coalesce(run_id > from_run, true) AND coalesce(run_id < to_run, true)
) AS replacements
FROM stays
