SELECT pmid, (row_number() OVER (PARTITION BY pmid ORDER BY weight DESC, feature, token))::INTEGER AS reason_rank,
    feature, token, weight
FROM latest JOIN feature_words USING (record_id) JOIN model_weights USING (feature, token)
WHERE prediction = 'Relevant' AND model_name = 'current' AND weight > 0
QUALIFY reason_rank <= 3
