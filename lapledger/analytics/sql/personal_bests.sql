WITH measured AS (
    SELECT activity_ids, unnest(['distance', 'moving_time', 'total_elevation_gain']) AS metric,
           account_id, sport_type, started_at,
           unnest([distance, moving_time::DOUBLE, total_elevation_gain]) AS best_value
    FROM dated_activities WHERE sport_type IS NOT NULL
)
SELECT *,
       max(best_value) OVER (PARTITION BY account_id, sport_type, metric ORDER BY started_at, activity_ids
                             ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS previous_best,
       best_value = max(best_value) OVER (PARTITION BY account_id, sport_type, metric) AS still_stands
FROM measured WHERE best_value > 0
QUALIFY previous_best IS NULL OR best_value > previous_best
