WITH RECURSIVE under(member, subject_id) AS (
    SELECT subject_id, subject_id FROM subject_tree
    UNION
    SELECT member, parent_id FROM under JOIN subject_tree USING (subject_id) WHERE parent_id IS NOT NULL
)
SELECT subject_id, count(DISTINCT member) - 1 AS narrower,
    count(DISTINCT pmid) FILTER (member = subject_id) AS direct_citations, count(DISTINCT pmid) AS total_citations
FROM under LEFT JOIN (FROM stored_terms WHERE kind = 'subject') ON term = member
WHERE subject_id IN (SELECT subject_id FROM subject_tree)
GROUP BY subject_id
