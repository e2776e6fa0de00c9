WITH judged AS (
    SELECT coalesce(nlm_unique_id, '') AS nlm_unique_id, score > 0 AS by_current,
        ifnull(word_sum, 0) + ifnull((SELECT bias FROM biases WHERE model_name = 'candidate'), 0) > 0 AS by_candidate
    FROM latest LEFT JOIN (FROM word_sums WHERE model_name = 'candidate') USING (record_id)
)
SELECT nlm_unique_id,
    count(*) FILTER (by_current AND by_candidate) AS both_keep,
    count(*) FILTER (by_current AND NOT by_candidate) AS only_current,
    count(*) FILTER (NOT by_current AND by_candidate) AS only_candidate,
    count(*) FILTER (NOT by_current AND NOT by_candidate) AS neither_keeps,
    (both_keep + neither_keeps) / count(*) AS agreement
FROM judged GROUP BY nlm_unique_id
