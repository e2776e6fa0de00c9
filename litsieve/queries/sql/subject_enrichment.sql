WITH items AS (SELECT pmid, prediction, trim(unnest(string_split(mesh_terms, ';')), E' \t\n\r') AS item FROM latest),
counts AS (
    SELECT split_part(item, ':', 1) AS subject_id,
        count(DISTINCT pmid) FILTER (prediction = 'Relevant') AS relevant,
        count(DISTINCT pmid) FILTER (prediction = 'Other') AS rejected
    FROM items WHERE item != '' GROUP BY ALL
)
SELECT *,
    ((relevant + 0.5) / ((SELECT count(*) FROM latest WHERE prediction = 'Relevant') - relevant + 0.5))
    / ((rejected + 0.5) / ((SELECT count(*) FROM latest WHERE prediction = 'Other') - rejected + 0.5)) AS odds_ratio
FROM counts
