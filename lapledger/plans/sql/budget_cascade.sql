WITH queue AS (
    SELECT account_id, 'efforts' AS stage, request_key, call_no <= 99 AS fits FROM pending_activities
    UNION ALL
    SELECT account_id, 'details', request_key,
           call_no <= 99 - (SELECT count(*) FROM pending_activities a WHERE a.account_id = e.account_id)
    FROM pending_efforts e
), stages AS (
    SELECT account_id, unnest(['efforts', 'details']) AS stage
    FROM (SELECT account_id FROM activity_ledger UNION SELECT account_id FROM segment_efforts)
)
SELECT account_id, stage, count(request_key) AS pending, count(*) FILTER (fits) AS granted,
       count(*) FILTER (NOT fits) AS deferred, min(request_key) FILTER (fits) AS lowest_granted_key
FROM stages LEFT JOIN queue USING (account_id, stage)
GROUP BY account_id, stage
