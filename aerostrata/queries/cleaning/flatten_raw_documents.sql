SELECT * EXCLUDE (run, landing_id, landed_at, is_loadable)
FROM raw_readings
WHERE run = 'stored'
