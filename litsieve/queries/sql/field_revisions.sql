WITH versions AS (
    SELECT record_id, pmid, run_id,
        [pmc, title, medline_ta, pubdate, author, affiliation, publication_types, mesh_terms, keywords,
            chemical_list, abstract, country, other_id, doi, nlm_unique_id] AS fields
    FROM deliveries WHERE pmid IS NOT NULL
),
paired AS (
    SELECT *, lag(record_id) OVER in_order AS previous_record_id, lag(fields) OVER in_order AS previous_fields
    FROM versions WINDOW in_order AS (PARTITION BY pmid ORDER BY run_id, record_id)
)
SELECT record_id, pmid, run_id, previous_record_id,
    list_filter(
        ['pmc', 'title', 'medline_ta', 'pubdate', 'author', 'affiliation', 'publication_types', 'mesh_terms',
            'keywords', 'chemical_list', 'abstract', 'country', 'other_id', 'doi', 'nlm_unique_id'],
        lambda name, i: coalesce(fields[i], '') != coalesce(previous_fields[i], '')
    ) AS changed_fields
FROM paired WHERE previous_record_id IS NOT NULL
