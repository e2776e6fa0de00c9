WITH found AS (
    SELECT search_name, term, prediction = 'Relevant' AS is_relevant,
        count(*) OVER (PARTITION BY record_id, search_name) = 1 AS is_sole
    FROM term_hits JOIN latest USING (record_id)
)
SELECT search_name, term, count(is_sole) AS hits, count(*) FILTER (is_sole) AS sole_hits,
    count(*) FILTER (is_relevant) AS relevant_hits, count(*) FILTER (is_sole AND is_relevant) AS sole_relevant_hits
FROM usable_terms LEFT JOIN found USING (search_name, term)
GROUP BY ALL
