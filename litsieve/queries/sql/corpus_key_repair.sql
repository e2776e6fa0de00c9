SELECT *, count(*) OVER (PARTITION BY pmid) AS versions
FROM (SELECT *, count(*) AS copies FROM stored_corpus WHERE pmid IS NOT NULL GROUP BY ALL)
