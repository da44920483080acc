SELECT account_id, activity_ids,
       start_date, activity_name, distance, moving_time, elapsed_time, sport_type, total_elevation_gain,
       'activity_information' AS ingest_file_name, true AS streamed
FROM sightings ANTI JOIN activities USING (account_id, activity_ids)
QUALIFY row_number() OVER (PARTITION BY account_id, activity_ids ORDER BY response_id, position) = 1
UNION ALL BY NAME
SELECT * EXCLUDE (ingested_at), false AS streamed FROM activities
