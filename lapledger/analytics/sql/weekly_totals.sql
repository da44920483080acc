WITH weeks AS (
    SELECT account_id, date_trunc('week', activity_day)::DATE AS week_start, sport, count(*) AS activity_count,
           coalesce(sum(distance), 0) AS total_distance, coalesce(sum(moving_time), 0)::BIGINT AS total_moving_time,
           coalesce(sum(total_elevation_gain), 0) AS total_gain
    FROM dated_activities GROUP BY ALL
)
SELECT w.*, coalesce(p.total_distance, 0) AS previous_distance
FROM weeks w LEFT JOIN weeks p ON p.account_id = w.account_id AND p.sport = w.sport AND p.week_start = w.week_start - 7
