WITH judged AS (
    SELECT model_name, verdict = 'Relevant' AS is_positive, bias + coalesce(word_sum, 0) AS score
    FROM (SELECT record_id, verdict, unnest((SELECT list(model_name) FROM biases)) AS model_name FROM examples)
    JOIN biases USING (model_name) LEFT JOIN word_sums USING (record_id, model_name)
),
ranked AS (
    SELECT *, rank() OVER (PARTITION BY model_name ORDER BY score)
        + (count(*) OVER (PARTITION BY model_name, score) - 1) / 2 AS mean_rank
    FROM judged
),
counts AS (
    SELECT model_name,
        count(*) FILTER (is_positive AND score > 0) AS true_pos,
        count(*) FILTER (NOT is_positive AND score > 0) AS false_pos,
        count(*) FILTER (is_positive AND score <= 0) AS false_neg,
        count(*) FILTER (NOT is_positive AND score <= 0) AS true_neg,
        count(*) FILTER (is_positive) AS positives,
        sum(mean_rank) FILTER (is_positive) AS rank_sum
    FROM biases LEFT JOIN ranked USING (model_name) GROUP BY ALL
)
SELECT * EXCLUDE (positives, rank_sum),
    true_pos / nullif(true_pos + false_pos, 0) AS precision_rate,
    true_pos / nullif(true_pos + false_neg, 0) AS recall_rate,
    2 * true_pos / nullif(2 * true_pos + false_pos + false_neg, 0) AS f1,
    (rank_sum - positives * (positives + 1) / 2) / nullif(positives * (false_pos + true_neg), 0) AS auc
FROM counts
