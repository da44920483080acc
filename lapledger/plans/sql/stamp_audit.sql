SELECT DISTINCT activity_ids AS activity_id, 'activity_ids' AS ingest_file_name,
       TIMESTAMPTZ '2024-07-01 00:00:00+00' AS ingested_at, account_id
FROM sightings
