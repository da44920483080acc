WITH windows AS (
    SELECT account_id, time_bucket(INTERVAL 15 MINUTES, fetched_at, 'UTC') AS window_start, count(*) AS calls
    FROM responses GROUP BY ALL
), days AS (
    SELECT *, sum(calls) OVER (
        PARTITION BY account_id, timezone('UTC', window_start)::DATE ORDER BY window_start)::BIGINT AS day_calls
    FROM windows
)
SELECT *, greatest(100 - calls, 0) AS window_left, greatest(1000 - day_calls, 0) AS day_left,
       least(window_left, day_left) AS calls_left, calls > 100 OR day_calls > 1000 AS over_quota
FROM days
