SELECT DISTINCT account_id, segment_id, activity_id FROM segment_efforts
