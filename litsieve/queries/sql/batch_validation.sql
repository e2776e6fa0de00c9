SELECT record_id, 'bad_key' AS problem, run_id FROM deliveries WHERE pmid IS NULL
UNION ALL
SELECT record_id, 'repeated_key', run_id FROM deliveries WHERE pmid IS NOT NULL
QUALIFY count(*) OVER (PARTITION BY run_id, pmid) > 1
UNION ALL
SELECT record_id, 'no_text', run_id FROM deliveries WHERE trim(concat(title, abstract), E' \t\n\r') = ''
UNION ALL
SELECT record_id, 'bad_year', run_id FROM deliveries
WHERE NOT regexp_full_match(trim(coalesce(pubdate, ''), E' \t\n\r'), '[0-9]{4}')
