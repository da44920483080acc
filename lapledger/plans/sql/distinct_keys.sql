SELECT DISTINCT account_id, segment_id FROM segment_efforts
