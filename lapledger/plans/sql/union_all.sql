SELECT account_id, activity_segment_jointid, segment_id, activity_id, ingest_file_name FROM segment_efforts
UNION ALL
SELECT account_id, activity_segment_jointid, segment_id, activity_id, 'segment_efforts_ids' FROM answered_efforts
