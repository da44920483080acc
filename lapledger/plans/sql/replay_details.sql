SELECT * EXCLUDE (response_id, request_key, fetched_at), 'segment_details' AS ingest_file_name
FROM usable_efforts
QUALIFY row_number() OVER (PARTITION BY account_id, returned_segment ORDER BY fetched_at DESC, response_id DESC) = 1
