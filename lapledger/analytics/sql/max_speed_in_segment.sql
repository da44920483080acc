WITH measured AS (
    SELECT *,
           CASE WHEN segment_distance > 0 AND segment_pr_time > 0
                THEN segment_distance / segment_pr_time END AS record_speed,
           CASE WHEN activity_max_speed > 0 THEN record_speed / activity_max_speed END AS share_of_max
    FROM unique_details
), lapped AS (
    SELECT *, count(*) OVER segment AS laps,
           max(share_of_max) FILTER (activity_day = pr_day AND share_of_max BETWEEN 0.8 AND 1) OVER segment AS best
    FROM measured WINDOW segment AS (PARTITION BY account_id, returned_activity, segment_name, segment_distance)
), placed AS (
    SELECT *, rank() OVER (
        PARTITION BY account_id, returned_activity ORDER BY best DESC, segment_name DESC, segment_distance DESC) AS place
    FROM lapped
)
SELECT returned_segment, account_id, returned_activity, activity_max_speed, record_speed, share_of_max,
       CASE WHEN activity_day = pr_day AND share_of_max > 1 THEN 'inconsistent'
            WHEN place = 1 AND best IS NOT NULL AND returned_activity IS NOT NULL
                THEN if(laps > 1, 'ambiguous', 'likely')
            WHEN share_of_max IS NOT NULL AND record_speed < activity_avg_speed THEN 'unlikely'
            ELSE 'unknown' END AS verdict
FROM placed
