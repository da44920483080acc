WITH stored AS (
    FROM activities QUALIFY row_number() OVER (PARTITION BY account_id, activity_ids ORDER BY ingested_at) = 1
), changed AS (
    SELECT n.*, if(s.ingested_at IS NULL, 'inserted', 'updated') AS action
    FROM latest_sightings n LEFT JOIN stored s USING (account_id, activity_ids)
    WHERE s.ingested_at IS NULL OR (n.fetched_at > s.ingested_at AND (
        n.start_date IS DISTINCT FROM s.start_date OR n.activity_name IS DISTINCT FROM s.activity_name
        OR n.distance IS DISTINCT FROM s.distance OR n.moving_time IS DISTINCT FROM s.moving_time
        OR n.elapsed_time IS DISTINCT FROM s.elapsed_time OR n.sport_type IS DISTINCT FROM s.sport_type
        OR n.total_elevation_gain IS DISTINCT FROM s.total_elevation_gain))
)
SELECT account_id, activity_ids,
       start_date, activity_name, distance, moving_time, elapsed_time, sport_type, total_elevation_gain, action
FROM (FROM changed
      UNION ALL BY NAME SELECT *, 'kept' AS action FROM stored ANTI JOIN changed USING (account_id, activity_ids))
