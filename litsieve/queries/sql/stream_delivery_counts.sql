SELECT run_id, to_timestamp(floor(epoch(parsed_at) / 3600) * 3600) AS hour_start, count(*) AS delivered,
    count(*) FILTER (prediction = 'Relevant') AS relevant, count(*) FILTER (pmid IS NULL) AS bad_keys
FROM scored JOIN (SELECT record_id, parsed_at FROM parsed_citations) USING (record_id)
GROUP BY ALL
