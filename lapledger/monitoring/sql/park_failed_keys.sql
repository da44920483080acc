WITH answered AS (
    FROM responses SEMI JOIN usable_responses USING (endpoint, response_id)
)
SELECT endpoint, account_id, request_key,
       count(*) FILTER (status IS DISTINCT FROM 429) AS attempts, count(*) FILTER (status = 429) AS rate_limited,
       attempts >= 3 AS parked, last(status ORDER BY fetched_at, response_id) AS last_status,
       max(fetched_at) AS last_fetched_at
FROM responses ANTI JOIN answered USING (endpoint, account_id, request_key)
WHERE endpoint <> 'listing'
GROUP BY endpoint, account_id, request_key
