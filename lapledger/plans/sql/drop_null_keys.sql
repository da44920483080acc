SELECT DISTINCT account_id, segment_id AS request_key FROM segment_efforts WHERE segment_id IS NOT NULL
