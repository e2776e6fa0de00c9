SELECT pmid FROM stored_corpus INTERSECT SELECT pmid FROM deliveries
