SELECT account_id, activity_ids,
       start_date, activity_name, distance, moving_time, elapsed_time, sport_type, total_elevation_gain,
       'activity_information' AS ingest_file_name
FROM first_sightings
QUALIFY row_number() OVER (PARTITION BY account_id ORDER BY activity_ids DESC) <= 10
