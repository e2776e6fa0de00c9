SELECT * FROM stored_corpus ANTI JOIN deliveries USING (pmid)
