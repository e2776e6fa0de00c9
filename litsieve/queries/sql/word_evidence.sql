WITH counts AS (
    SELECT feature, token,
        count(*) FILTER (verdict = 'Relevant') AS relevant, count(*) FILTER (verdict = 'Other') AS rejected
    FROM feature_words JOIN examples USING (record_id) GROUP BY ALL
)
SELECT *,
    ((relevant + 1) / (SELECT count(*) + 2 FROM examples WHERE verdict = 'Relevant'))
    / ((rejected + 1) / (SELECT count(*) + 2 FROM examples WHERE verdict = 'Other')) AS likelihood_ratio
FROM counts
