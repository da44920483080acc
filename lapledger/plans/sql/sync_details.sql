WITH calls AS (
    SELECT * FROM pending_efforts e
    WHERE call_no <= 99 - (SELECT count(*) FROM pending_activities a WHERE a.account_id = e.account_id)
)
SELECT * EXCLUDE (response_id, request_key, fetched_at), 'segment_details' AS ingest_file_name
FROM effort_answers
SEMI JOIN calls USING (account_id, request_key)
ANTI JOIN segment_details USING (account_id, returned_segment)
QUALIFY row_number() OVER (PARTITION BY account_id, returned_segment ORDER BY fetched_at DESC, response_id DESC) = 1
