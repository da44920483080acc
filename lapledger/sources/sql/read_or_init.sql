SELECT call_no, account_id, activity_ids,
       start_date, activity_name, distance, moving_time, elapsed_time, sport_type, total_elevation_gain
FROM (SELECT 1 AS call_no, * FROM activities
      UNION ALL BY NAME SELECT 2 AS call_no, * FROM first_sightings
      UNION ALL BY NAME SELECT 3 AS call_no, * FROM first_sightings)
