SELECT account_id, activity_ids,
       start_date, activity_name, distance, moving_time, elapsed_time, sport_type, total_elevation_gain,
       'activity_information' AS ingest_file_name
FROM first_sightings ANTI JOIN activities USING (account_id, activity_ids)
