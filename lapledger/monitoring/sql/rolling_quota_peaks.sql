WITH counted AS (
    SELECT account_id, fetched_at,
           count(*) OVER (w RANGE BETWEEN 899999999 PRECEDING AND CURRENT ROW) AS in_15m,
           count(*) OVER (w RANGE BETWEEN 86399999999 PRECEDING AND CURRENT ROW) AS in_24h
    FROM responses WINDOW w AS (PARTITION BY account_id ORDER BY epoch_us(fetched_at))
)
SELECT account_id, max(in_15m) AS peak_15m, max(in_24h) AS peak_24h,
       count(*) FILTER (in_15m > 100 OR in_24h > 1000) AS calls_over,
       min(fetched_at) FILTER (in_15m > 100 OR in_24h > 1000) AS first_over_at
FROM counted GROUP BY account_id
