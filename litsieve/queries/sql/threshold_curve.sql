WITH counts AS (
    SELECT threshold,
        (SELECT count(*) FROM scored WHERE score >= threshold) AS rows_kept,
        (SELECT count(*) FROM examples WHERE score >= threshold) AS examples_kept,
        (SELECT count(*) FROM examples WHERE score >= threshold AND verdict = 'Relevant') AS true_pos
    FROM (SELECT DISTINCT score AS threshold FROM examples)
)
SELECT *, true_pos / examples_kept AS precision_rate,
    true_pos / nullif((SELECT count(*) FROM examples WHERE verdict = 'Relevant'), 0) AS recall_rate
FROM counts
