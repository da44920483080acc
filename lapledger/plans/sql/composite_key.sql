SELECT DISTINCT account_id, segment_id, activity_id,
       coalesce(segment_id::VARCHAR, '') || activity_id::VARCHAR AS activity_segment_jointid
FROM segment_efforts
