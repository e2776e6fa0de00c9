SELECT * EXCLUDE (run_id) FROM deliveries
