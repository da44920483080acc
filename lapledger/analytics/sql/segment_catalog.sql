WITH efforts AS (
    SELECT *, count(*) OVER (PARTITION BY segment_name, segment_distance, activity_type) AS of_type
    FROM unique_details WHERE segment_name IS NOT NULL AND segment_distance IS NOT NULL
)
SELECT segment_name, segment_distance, count(*) AS effort_count,
       count(DISTINCT returned_activity) AS activity_count, count(DISTINCT account_id) AS account_count,
       CASE WHEN segment_distance > 0
            THEN (max(segment_elevation_high) - min(segment_elevation_low)) / segment_distance END AS grade,
       min(segment_pr_time) FILTER (segment_pr_time > 0) AS best_pr_time,
       first(activity_type ORDER BY of_type DESC, activity_type) FILTER (activity_type IS NOT NULL) AS main_type
FROM efforts GROUP BY segment_name, segment_distance
