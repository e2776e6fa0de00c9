SELECT * EXCLUDE (record_id, run_id), record_id, run_id,
    count(*) OVER (PARTITION BY pmid) AS deliveries, min(run_id) OVER (PARTITION BY pmid) AS first_run
FROM deliveries WHERE pmid IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY pmid ORDER BY run_id DESC, record_id DESC) = 1
