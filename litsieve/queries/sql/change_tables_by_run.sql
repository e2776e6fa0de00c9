SELECT * EXCLUDE (score) FROM scored WHERE prediction = 'Relevant'
