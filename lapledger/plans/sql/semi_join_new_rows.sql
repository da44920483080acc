SELECT response_id, position, account_id, activity_ids,
       start_date, activity_name, distance, moving_time, elapsed_time, sport_type, total_elevation_gain
FROM sightings s
WHERE NOT EXISTS (SELECT 1 FROM activity_ledger l WHERE l.account_id = s.account_id AND l.activity_id = s.activity_ids)
