SELECT 'activity' AS endpoint, account_id, request_key,
       'https://api.example.invalid/activities/' || request_key || '?include_all_efforts=true' AS url
FROM pending_activities
UNION ALL
SELECT 'effort', account_id, request_key,
       'https://api.example.invalid/segment_efforts/' || request_key || '?include_all_efforts=true'
FROM pending_efforts
