WITH history AS (
    SELECT *, activity_ids AS activity_id FROM typed_activities
    QUALIFY row_number() OVER (PARTITION BY account_id, activity_ids ORDER BY ingested_at) = 1
), details AS (
    SELECT *, returned_segment AS segment_id FROM typed_details
    QUALIFY row_number() OVER (PARTITION BY account_id, returned_segment ORDER BY ingested_at) = 1
)
SELECT account_id, activity_id, segment_id,
       CASE WHEN segment_id IS NULL THEN 'no_efforts' WHEN returned_segment IS NULL THEN 'pending'
            ELSE 'complete' END AS state,
       started_at, sport_type, distance AS activity_distance, segment_name, segment_distance,
       segment_elevation_high - segment_elevation_low AS segment_rise, segment_pr_time
FROM (SELECT DISTINCT account_id, activity_id, segment_id FROM segment_efforts)
LEFT JOIN history USING (account_id, activity_id)
LEFT JOIN details USING (account_id, segment_id)
