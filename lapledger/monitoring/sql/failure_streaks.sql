WITH calls AS (
    SELECT *, row_number() OVER (PARTITION BY account_id ORDER BY fetched_at, endpoint_no, response_id) AS n
    FROM responses
), failures AS (
    SELECT *, n - row_number() OVER (PARTITION BY account_id ORDER BY n) AS streak
    FROM calls WHERE status IS DISTINCT FROM 200
), streaks AS (
    SELECT account_id, max(n) + 1 AS n, min(fetched_at) AS started_at, max(fetched_at) AS ended_at,
           count(*) AS length, count(*) FILTER (status = 429) AS rate_limited
    FROM failures GROUP BY account_id, streak HAVING count(*) >= 3
)
SELECT account_id, row_number() OVER (PARTITION BY account_id ORDER BY n) AS streak_no,
       started_at, ended_at, length AS calls, rate_limited, fetched_at AS recovered_at
FROM streaks LEFT JOIN calls USING (account_id, n)
