SELECT * EXCLUDE (response_id, request_key, fetched_at), 'segment_details' AS ingest_file_name
FROM usable_efforts ANTI JOIN segment_details USING (account_id, returned_segment)
QUALIFY row_number() OVER (PARTITION BY account_id, returned_segment ORDER BY response_id) = 1
