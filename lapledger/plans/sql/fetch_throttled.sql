SELECT account_id, request_key AS segment_id, call_no,
       TIMESTAMPTZ '2024-07-01 00:00:00+00'
           + to_minutes((call_no - 1) // 1000 * 1440 + (call_no - 1) % 1000 // 100 * 15) AS window_start,
       response_id IS NOT NULL AS fetched, segment_name, segment_pr_time
FROM pending_efforts LEFT JOIN effort_answers USING (account_id, request_key)
