SELECT a.response_id, a.segment_id AS effort_id, a.account_id, a.fetched_at AS announced_at,
       min(d.fetched_at) AS detailed_at, min(d.fetched_at) IS NULL AS overdue
FROM announced_efforts a
LEFT JOIN usable_efforts d ON d.account_id = a.account_id AND d.request_key = a.segment_id
                          AND d.fetched_at BETWEEN a.fetched_at AND a.fetched_at + INTERVAL 24 HOURS
GROUP BY 1, 2, 3, 4
