WITH journals AS (
    SELECT nlm_unique_id, count(*) AS citations, count(*) FILTER (prediction = 'Relevant') AS relevant
    FROM latest WHERE trim(nlm_unique_id, E' \t\n\r') != '' GROUP BY ALL
),
abbreviations AS (
    SELECT nlm_unique_id, medline_ta FROM latest WHERE trim(medline_ta, E' \t\n\r') != ''
    GROUP BY nlm_unique_id, medline_ta
    QUALIFY row_number() OVER (PARTITION BY nlm_unique_id ORDER BY count(*) DESC, medline_ta) = 1
)
SELECT nlm_unique_id, medline_ta, citations, relevant, relevant / citations AS relevant_share,
    (row_number() OVER ranking)::INTEGER AS journal_rank,
    sum(relevant) OVER ranking / nullif(sum(relevant) OVER (), 0) AS cumulative_share
FROM journals LEFT JOIN abbreviations USING (nlm_unique_id)
WINDOW ranking AS (ORDER BY relevant DESC, nlm_unique_id)
