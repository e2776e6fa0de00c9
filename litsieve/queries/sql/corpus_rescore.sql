WITH pool AS MATERIALIZED (
    SELECT *, row_number() OVER () AS pool_id FROM (
        SELECT * EXCLUDE (prediction) FROM stored_corpus ANTI JOIN deliveries USING (pmid)
        UNION ALL
        SELECT * EXCLUDE (record_id, run_id, score, prediction) FROM newest_deliveries
    )
),
pool_words AS (
    SELECT DISTINCT pool_id, feature, lower(unnest(regexp_extract_all(text, '[A-Za-z0-9]+'))) AS token
    FROM pool UNPIVOT (text FOR feature IN (
        abstract, title, medline_ta, keywords, publication_types, chemical_list, country, author, mesh_terms
    ))
),
pool_sums AS (
    SELECT pool_id, sum(weight) AS word_sum FROM pool_words JOIN model_weights USING (feature, token)
    WHERE model_name = 'candidate' GROUP BY ALL
)
SELECT pool.* EXCLUDE (pool_id), 'Relevant' AS prediction,
    (coalesce(word_sum, 0) + coalesce((SELECT bias FROM biases WHERE model_name = 'candidate'), 0))::BIGINT AS score
FROM pool LEFT JOIN pool_sums USING (pool_id)
WHERE score > 0
