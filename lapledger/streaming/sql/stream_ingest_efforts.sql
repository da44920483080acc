SELECT account_id, concat(segment_id, activity_id) AS activity_segment_jointid, segment_id, activity_id,
       'segment_efforts_ids' AS ingest_file_name
FROM (
    SELECT account_id, segment_id, activity_id FROM announced_efforts
    EXCEPT SELECT account_id, segment_id, activity_id FROM segment_efforts
    UNION
    SELECT account_id, NULL, request_key FROM usable_activities r
    WHERE NOT EXISTS (SELECT 1 FROM segment_efforts s WHERE s.account_id = r.account_id
                      AND s.activity_id = r.request_key)
      AND NOT EXISTS (SELECT 1 FROM announced_efforts e WHERE e.account_id = r.account_id
                      AND e.activity_id = r.request_key AND e.response_id <= r.response_id)
)
