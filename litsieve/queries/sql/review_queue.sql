WITH judged AS (SELECT pmid FROM deliveries JOIN review_labels USING (record_id) WHERE verdict IN ('Relevant', 'Other'))
SELECT (row_number() OVER (ORDER BY abs(score), pmid))::INTEGER AS queue_rank, pmid, record_id, title, score
FROM latest ANTI JOIN judged USING (pmid)
QUALIFY queue_rank <= 200
