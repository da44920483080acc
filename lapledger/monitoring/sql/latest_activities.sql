SELECT account_id, row_number() OVER (PARTITION BY account_id ORDER BY activity_ids DESC, ingested_at)::INT AS position,
       activity_ids, start_date, activity_name, distance, moving_time, elapsed_time, sport_type, total_elevation_gain,
       ingested_at
FROM activities
QUALIFY position <= 20
