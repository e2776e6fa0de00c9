WITH deliveries AS (
    SELECT record_id, run_id,
        CASE WHEN regexp_full_match(pmid, '[ \t\n\r]*[+-]?[0-9]+[ \t\n\r]*')
            THEN TRY_CAST(trim(pmid, E' \t\n\r') AS INTEGER) END::BIGINT AS pmid,
        pmc, title, medline_ta, pubdate, authors AS author, affiliations AS affiliation, publication_types,
        mesh_terms, keywords, chemical_list, abstract, country, other_id, doi, nlm_unique_id
    FROM parsed_citations
),
feature_texts AS (
    SELECT record_id, run_id, feature, coalesce(text, '') AS text
    FROM deliveries UNPIVOT INCLUDE NULLS (text FOR feature IN (
        abstract, title, medline_ta, keywords, publication_types, chemical_list, country, author, mesh_terms
    ))
),
feature_words AS (
    SELECT DISTINCT record_id, run_id, feature, lower(word) AS token
    FROM (SELECT * EXCLUDE (text), unnest(regexp_extract_all(text, '[A-Za-z0-9]+')) AS word FROM feature_texts)
),
word_sums AS (
    SELECT record_id, model_name, sum(weight) AS word_sum
    FROM feature_words JOIN model_weights USING (feature, token)
    GROUP BY ALL
),
biases AS (
    SELECT model_name, coalesce(sum(weight) FILTER (feature = 'bias'), 0) AS bias FROM model_weights GROUP BY ALL
),
scored AS (
    SELECT *, if(score > 0, 'Relevant', 'Other') AS prediction
    FROM (
        SELECT deliveries.*,
            (ifnull(word_sum, 0) + ifnull((SELECT bias FROM biases WHERE model_name = 'current'), 0))::BIGINT AS score
        FROM deliveries LEFT JOIN (FROM word_sums WHERE model_name = 'current') USING (record_id)
    )
),
latest AS (
    FROM scored WHERE pmid IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY pmid ORDER BY run_id DESC, record_id DESC) = 1
),
newest_deliveries AS (
    FROM scored QUALIFY pmid IS NULL OR run_id = max(run_id) OVER (PARTITION BY pmid)
),
caught_up AS (
    SELECT *, NULL::BIGINT AS run_id FROM stored_corpus ANTI JOIN deliveries USING (pmid)
    UNION ALL BY NAME
    SELECT * EXCLUDE (record_id, score) FROM newest_deliveries WHERE prediction = 'Relevant'
),
merge_steps AS (
    SELECT run_id, pmid,
        coalesce(lag(rows_after) OVER (PARTITION BY pmid ORDER BY run_id), stored_rows, 0) AS rows_before, rows_after
    FROM (
        SELECT run_id, pmid, count(*) FILTER (prediction = 'Relevant') AS rows_after
        FROM scored WHERE pmid IS NOT NULL GROUP BY ALL
    )
    LEFT JOIN (SELECT pmid, count(*) AS stored_rows FROM stored_corpus GROUP BY ALL) USING (pmid)
),
examples AS (
    FROM scored JOIN (
        SELECT record_id, min(verdict) AS verdict FROM review_labels WHERE verdict IN ('Relevant', 'Other')
        GROUP BY ALL HAVING count(DISTINCT verdict) = 1
    ) USING (record_id)
),
usable_terms AS (
    SELECT DISTINCT search_name, lower(trim(term, E' \t\n\r')) AS term
    FROM search_terms WHERE trim(term, E' \t\n\r') != ''
),
term_hits AS (
    SELECT record_id, search_name, term
    FROM (SELECT record_id, lower(title) AS title, lower(abstract) AS abstract FROM deliveries)
    JOIN usable_terms ON contains(title, term) OR contains(abstract, term)
),
stored_items AS (
    SELECT pmid, kind, trim(unnest(string_split(text, ';')), E' \t\n\r') AS item
    FROM stored_corpus UNPIVOT (text FOR kind IN (
        mesh_terms AS subject, chemical_list AS chemical, publication_types AS type, keywords AS keyword, author
    ))
    WHERE pmid IS NOT NULL
),
stored_terms AS (
    SELECT pmid, kind,
        CASE kind WHEN 'keyword' THEN lower(item) WHEN 'author' THEN item ELSE split_part(item, ':', 1) END AS term,
        min(substr(item, instr(item, ':') + 1))
            FILTER (kind NOT IN ('keyword', 'author') AND contains(item, ':')) AS term_name
    FROM stored_items WHERE item != '' GROUP BY ALL
)
