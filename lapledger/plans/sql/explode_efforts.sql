SELECT request_key, * EXCLUDE (request_key) FROM answered_efforts WHERE segment_id IS NOT NULL
