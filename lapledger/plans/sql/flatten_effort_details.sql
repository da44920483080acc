SELECT * EXCLUDE (request_key, fetched_at) FROM usable_efforts
