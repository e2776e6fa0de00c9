WITH RECURSIVE pooled AS (
    SELECT DISTINCT pmid, lower(trim(doi, E' \t\n\r')) AS doi, lower(trim(pmc, E' \t\n\r')) AS pmc
    FROM (SELECT pmid, doi, pmc FROM stored_corpus UNION ALL SELECT pmid, doi, pmc FROM deliveries)
    WHERE pmid IS NOT NULL
),
links AS (
    SELECT a.pmid AS member, b.pmid AS neighbour FROM pooled AS a JOIN pooled AS b USING (doi) WHERE doi != ''
    UNION
    SELECT a.pmid, b.pmid FROM pooled AS a JOIN pooled AS b USING (pmc) WHERE pmc != ''
),
reached(pmid, member) AS (
    SELECT DISTINCT pmid, pmid FROM pooled
    UNION
    SELECT pmid, neighbour FROM reached JOIN links USING (member)
)
SELECT pmid, min(member) AS group_id, count(*) AS group_size FROM reached GROUP BY pmid
