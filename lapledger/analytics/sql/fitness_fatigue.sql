WITH days AS (
    SELECT account_id, activity_day, sum(moving_time) / 60 AS load_minutes
    FROM dated_activities WHERE moving_time > 0 GROUP BY ALL
)
SELECT d.account_id, d.activity_day, d.load_minutes,
       sum(e.load_minutes / 42 * pow(41 / 42, d.activity_day - e.activity_day)) AS fitness,
       sum(e.load_minutes / 7 * pow(6 / 7, d.activity_day - e.activity_day)) AS fatigue
FROM days d JOIN days e ON e.account_id = d.account_id AND e.activity_day <= d.activity_day
GROUP BY ALL
