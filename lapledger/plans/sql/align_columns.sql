SELECT activity_segment_jointid, segment_id, activity_id,
       NULL::VARCHAR AS ingest_file_name, NULL::TIMESTAMPTZ AS ingested_at, account_id
FROM answered_efforts WHERE segment_id IS NULL
