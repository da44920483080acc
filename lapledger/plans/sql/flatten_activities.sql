SELECT response_id, position, account_id, activity_ids,
       start_date, activity_name, distance, moving_time, elapsed_time, sport_type, total_elevation_gain
FROM sightings
