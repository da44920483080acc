SELECT DISTINCT account_id, activity_segment_jointid, segment_id, activity_id,
       'segment_efforts_ids' AS ingest_file_name
FROM unstored_efforts JOIN pending_activities USING (account_id, request_key)
WHERE call_no <= 99
