WITH authorships AS (
    SELECT pmid, term, count(*) OVER (PARTITION BY pmid) AS team_size FROM stored_terms WHERE kind = 'author'
)
SELECT a.term AS author_a, b.term AS author_b, count(*) AS citations, sum(1 / (a.team_size - 1)) AS strength
FROM authorships AS a JOIN authorships AS b ON a.pmid = b.pmid AND a.term < b.term
GROUP BY ALL
