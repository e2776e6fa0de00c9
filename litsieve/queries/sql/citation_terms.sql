SELECT * FROM stored_terms
