SELECT * FROM stored_corpus
