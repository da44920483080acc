WITH requests AS (
    SELECT account_id, 'activity' AS endpoint, request_key, 'activities/' AS path FROM pending_activities
    UNION ALL SELECT account_id, 'effort', request_key, 'segment_efforts/' FROM pending_efforts
), newest AS (
    FROM responses
    QUALIFY row_number() OVER (
        PARTITION BY endpoint, account_id, request_key ORDER BY fetched_at DESC, response_id DESC) = 1
)
SELECT account_id, endpoint, request_key,
       'https://api.example.invalid/' || path || request_key || '?include_all_efforts=true' AS request_url,
       status, body, if(response_id IS NULL, 'no response', error) AS error
FROM requests LEFT JOIN newest USING (account_id, endpoint, request_key)
