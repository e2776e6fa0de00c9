WITH counted AS (SELECT *, count(*) OVER (PARTITION BY kind, term) AS citations FROM stored_terms),
pairs AS (
    SELECT chemical.term AS chemical_id, subject.term AS subject_id, count(*) AS together,
        chemical.citations AS chemical_citations, subject.citations AS subject_citations
    FROM counted AS chemical JOIN counted AS subject USING (pmid)
    WHERE chemical.kind = 'chemical' AND subject.kind = 'subject' GROUP BY ALL
)
SELECT *, together * (SELECT count(DISTINCT pmid) FROM stored_corpus) / (chemical_citations * subject_citations) AS lift
FROM pairs
