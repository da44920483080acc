SELECT account_id, time_bucket(INTERVAL 15 MINUTES, fetched_at, 'UTC') AS window_start, count(*) AS calls,
       count(*) FILTER (status IS DISTINCT FROM 200) AS failed_calls, count(*) FILTER (status = 429) AS rate_limited,
       greatest(100 - count(*), 0) AS window_left
FROM responses GROUP BY 1, 2
