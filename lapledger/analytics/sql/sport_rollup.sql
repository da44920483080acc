SELECT ['year_sport', 'year', 'sport', 'all'][grouping(y, s) + 1] AS grain,
       coalesce(y, -1)::INT AS start_year, coalesce(s, 'all') AS sport,
       count(*) AS activity_count, count(DISTINCT account_id) AS account_count,
       coalesce(sum(distance), 0) AS total_distance, coalesce(sum(moving_time), 0)::BIGINT AS total_moving_time,
       sum(distance) FILTER (timed) / sum(moving_time) FILTER (timed) AS mean_speed
FROM (SELECT *, year(activity_day) AS y, sport AS s, distance > 0 AND moving_time > 0 AS timed FROM dated_activities)
GROUP BY CUBE (y, s)
