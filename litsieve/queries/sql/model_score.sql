SELECT record_id, pmid, score, prediction FROM scored
