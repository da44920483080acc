WITH calls AS (
    FROM (SELECT DISTINCT account_id, segment_id AS request_key FROM segment_efforts WHERE segment_id IS NOT NULL)
    QUALIFY row_number() OVER (PARTITION BY account_id ORDER BY request_key DESC) <= 15
)
SELECT * EXCLUDE (response_id, request_key, fetched_at), 'segment_details' AS ingest_file_name
FROM effort_answers SEMI JOIN calls USING (account_id, request_key)
QUALIFY row_number() OVER (PARTITION BY account_id, returned_segment ORDER BY fetched_at DESC, response_id DESC) = 1
