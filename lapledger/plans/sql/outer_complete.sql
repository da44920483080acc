SELECT request_key, * EXCLUDE (request_key) FROM answered_efforts
