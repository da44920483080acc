WITH yielded AS (
    FROM unstored_efforts JOIN pending_activities USING (account_id, request_key)
), queue AS (
    SELECT *, (row_number() OVER (PARTITION BY account_id ORDER BY stage, request_key DESC) + 98) // 99 AS run_no
    FROM (SELECT 1 AS stage, account_id, request_key FROM pending_activities
          UNION ALL
          SELECT 2, * FROM (SELECT account_id, segment_id FROM segment_efforts
                            UNION SELECT account_id, segment_id FROM yielded
                            EXCEPT SELECT account_id, returned_segment FROM segment_details)
          WHERE segment_id IS NOT NULL)
), events AS (
    SELECT account_id, run_no, if(stage = 1, 'activity call', 'effort call') AS kind FROM queue
    UNION ALL SELECT account_id, run_no, 'failed'
    FROM queue ANTI JOIN activity_answers USING (account_id, request_key) WHERE stage = 1
    UNION ALL SELECT account_id, run_no, 'failed'
    FROM queue ANTI JOIN effort_answers USING (account_id, request_key) WHERE stage = 2
    UNION ALL SELECT account_id, min(run_no), 'effort row'
    FROM queue JOIN yielded USING (account_id, request_key) WHERE stage = 1
    GROUP BY account_id, segment_id, activity_id
    UNION ALL SELECT account_id, min(run_no), 'detail'
    FROM queue JOIN effort_answers USING (account_id, request_key)
    ANTI JOIN segment_details USING (account_id, returned_segment) WHERE stage = 2
    GROUP BY account_id, returned_segment
)
SELECT account_id, run_no,
       count(*) FILTER (kind = 'activity call') AS activity_calls,
       count(*) FILTER (kind = 'effort call') AS effort_calls,
       count(*) FILTER (kind = 'failed') AS failed_calls,
       count(*) FILTER (kind = 'effort row') AS effort_rows_added,
       count(*) FILTER (kind = 'detail') AS details_added
FROM events GROUP BY account_id, run_no
