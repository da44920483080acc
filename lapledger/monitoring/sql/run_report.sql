WITH calls AS (
    SELECT *, endpoint <> 'listing' AND bool_or(status = 200) OVER (
        PARTITION BY endpoint, account_id, request_key ORDER BY fetched_at, response_id
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS repeated
    FROM responses
)
SELECT account_id, run_id, min(fetched_at) AS first_call_at, max(fetched_at) AS last_call_at,
       count(*) FILTER (endpoint = 'listing') AS listing_calls,
       count(*) FILTER (endpoint = 'activity') AS activity_calls,
       count(*) FILTER (endpoint = 'effort') AS effort_calls,
       count(*) FILTER (status IS DISTINCT FROM 200) AS failed_calls,
       count(*) FILTER (status = 429) AS rate_limited,
       count(*) FILTER (repeated) AS repeat_calls,
       activity_calls + effort_calls > 99 AS over_budget
FROM calls GROUP BY account_id, run_id
