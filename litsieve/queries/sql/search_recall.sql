WITH counts AS (
    SELECT search_name, (SELECT count(*) FROM examples WHERE verdict = 'Relevant') AS wanted,
        count(*) FILTER (verdict = 'Relevant') AS found,
        count(*) FILTER (verdict = 'Relevant' AND prediction = 'Relevant') AS kept,
        count(*) FILTER (verdict = 'Other' AND prediction = 'Relevant') AS unwanted_kept
    FROM (SELECT DISTINCT search_name FROM search_terms)
    LEFT JOIN (SELECT DISTINCT search_name, record_id FROM term_hits) USING (search_name)
    LEFT JOIN examples USING (record_id)
    GROUP BY search_name
)
SELECT *, found / nullif(wanted, 0) AS search_recall, kept / nullif(wanted, 0) AS overall_recall FROM counts
