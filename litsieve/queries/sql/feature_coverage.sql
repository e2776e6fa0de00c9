WITH record_counts AS (
    SELECT run_id, feature, count(*) AS records, count(*) FILTER (trim(text, E' \t\n\r') = '') AS blank_records
    FROM feature_texts GROUP BY ALL
),
word_counts AS (
    SELECT run_id, feature, count(*) AS words, count(weight) AS known_words
    FROM feature_words LEFT JOIN (FROM model_weights WHERE model_name = 'current') USING (feature, token) GROUP BY ALL
)
SELECT record_counts.*, coalesce(words, 0) AS words, coalesce(known_words, 0) AS known_words,
    word_counts.known_words / word_counts.words AS coverage
FROM record_counts LEFT JOIN word_counts USING (run_id, feature)
