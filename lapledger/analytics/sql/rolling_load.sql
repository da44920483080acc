WITH days AS (
    SELECT account_id, activity_day, sum(moving_time)::BIGINT AS day_seconds
    FROM dated_activities WHERE moving_time > 0 GROUP BY ALL
)
SELECT d.account_id, d.activity_day, d.day_seconds,
       (sum(e.day_seconds) FILTER (d.activity_day - e.activity_day < 7))::BIGINT AS seconds_7d,
       sum(e.day_seconds)::BIGINT AS seconds_28d, 4 * seconds_7d / seconds_28d AS load_ratio
FROM days d JOIN days e ON e.account_id = d.account_id AND d.activity_day - e.activity_day BETWEEN 0 AND 27
GROUP BY d.account_id, d.activity_day, d.day_seconds
