WITH years AS (
    SELECT pmid, max(trim(pubdate, E' \t\n\r'))::INTEGER AS pub_year FROM stored_corpus
    WHERE pmid IS NOT NULL AND regexp_full_match(trim(pubdate, E' \t\n\r'), '[0-9]{4}') GROUP BY pmid
),
counts AS (
    SELECT term AS subject_id, pub_year, count(*) AS citations
    FROM stored_terms JOIN years USING (pmid) WHERE kind = 'subject' GROUP BY ALL
)
SELECT counts.*, counts.citations / (SELECT count(*) FROM years WHERE years.pub_year = counts.pub_year) AS year_share,
    counts.citations - coalesce(earlier.citations, 0) AS growth
FROM counts
LEFT JOIN counts AS earlier ON earlier.subject_id = counts.subject_id AND earlier.pub_year = counts.pub_year - 1
