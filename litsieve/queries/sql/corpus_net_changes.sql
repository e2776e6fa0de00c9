SELECT * EXCLUDE (copies), sum(copies)::BIGINT AS delta
FROM (
    SELECT * EXCLUDE (prediction, run_id), 1 AS copies FROM caught_up
    UNION ALL
    SELECT * EXCLUDE (prediction), -1 FROM stored_corpus
)
GROUP BY ALL HAVING delta != 0
