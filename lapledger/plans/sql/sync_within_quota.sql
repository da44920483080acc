WITH clocked AS (
    SELECT account_id, fetched_at, max(fetched_at) OVER (PARTITION BY account_id) AS clock FROM responses
    UNION ALL SELECT account_id, NULL, NULL FROM stored_rows
), allowances AS (
    SELECT account_id,
           greatest(0, least(100 - count(*) FILTER (fetched_at >= time_bucket(INTERVAL 15 MINUTE, clock)),
                             1000 - count(*) FILTER (fetched_at >= date_trunc('day', clock)))) AS allowance
    FROM clocked GROUP BY account_id
), listed AS (
    SELECT account_id, activity_ids AS activity_id
    FROM first_sightings JOIN allowances USING (account_id) WHERE allowance > 0
), activity_queue AS (
    SELECT account_id, activity_id AS request_key,
           row_number() OVER (PARTITION BY account_id ORDER BY activity_id DESC) < allowance AS is_called
    FROM (FROM listed UNION SELECT account_id, activity_id FROM activity_ledger
          EXCEPT SELECT account_id, activity_id FROM segment_efforts)
    JOIN allowances USING (account_id)
), new_efforts AS (
    SELECT DISTINCT account_id, segment_id, activity_id
    FROM unstored_efforts JOIN activity_queue USING (account_id, request_key) WHERE is_called
), effort_queue AS (
    SELECT account_id, segment_id AS request_key,
           row_number() OVER (PARTITION BY account_id ORDER BY segment_id DESC) + coalesce(spent, 0) < allowance
               AS is_called
    FROM (SELECT account_id, segment_id FROM segment_efforts UNION SELECT account_id, segment_id FROM new_efforts
          EXCEPT SELECT account_id, returned_segment FROM segment_details)
    JOIN allowances USING (account_id)
    LEFT JOIN (SELECT account_id, count(*) AS spent FROM activity_queue WHERE is_called GROUP BY 1) USING (account_id)
    WHERE segment_id IS NOT NULL
), events AS (
    SELECT account_id, 'history' AS kind FROM (FROM listed EXCEPT SELECT account_id, activity_ids FROM activities)
    UNION ALL SELECT account_id, 'ledger' FROM (FROM listed EXCEPT SELECT account_id, activity_id FROM activity_ledger)
    UNION ALL SELECT account_id, if(is_called, 'activity call', 'deferred') FROM activity_queue
    UNION ALL SELECT account_id, if(segment_id IS NULL, 'placeholder', 'effort') FROM new_efforts
    UNION ALL SELECT account_id, if(is_called, 'effort call', 'deferred') FROM effort_queue
    UNION ALL SELECT account_id, 'detail' FROM (
        SELECT account_id, returned_segment
        FROM effort_answers JOIN effort_queue USING (account_id, request_key) WHERE is_called
        EXCEPT SELECT account_id, returned_segment FROM segment_details)
)
SELECT account_id, allowance, least(allowance, 1) AS listing_calls,
       count(*) FILTER (kind = 'history') AS activities_added,
       count(*) FILTER (kind = 'ledger') AS ledger_added,
       count(*) FILTER (kind = 'activity call') AS activity_calls,
       count(*) FILTER (kind = 'effort') AS efforts_added,
       count(*) FILTER (kind = 'placeholder') AS placeholders_added,
       count(*) FILTER (kind = 'effort call') AS effort_calls,
       count(*) FILTER (kind = 'detail') AS details_added,
       count(*) FILTER (kind = 'deferred') AS deferred
FROM allowances LEFT JOIN events USING (account_id) GROUP BY account_id, allowance
