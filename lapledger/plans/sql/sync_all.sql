WITH listed AS (
    SELECT account_id, activity_ids AS activity_id FROM first_sightings
), activity_calls AS (
    SELECT account_id, activity_id AS request_key
    FROM (FROM listed UNION SELECT account_id, activity_id FROM activity_ledger
          EXCEPT SELECT account_id, activity_id FROM segment_efforts)
    QUALIFY row_number() OVER (PARTITION BY account_id ORDER BY activity_id DESC) <= 99
), new_efforts AS (
    SELECT DISTINCT account_id, segment_id, activity_id
    FROM unstored_efforts JOIN activity_calls USING (account_id, request_key)
), effort_calls AS (
    SELECT account_id, segment_id AS request_key
    FROM (SELECT account_id, segment_id FROM segment_efforts UNION SELECT account_id, segment_id FROM new_efforts
          EXCEPT SELECT account_id, returned_segment FROM segment_details)
    LEFT JOIN (SELECT account_id, count(*) AS spent FROM activity_calls GROUP BY 1) USING (account_id)
    WHERE segment_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY account_id ORDER BY segment_id DESC) <= 99 - coalesce(spent, 0)
), events AS (
    SELECT account_id, 'known' AS kind FROM responses
    UNION ALL SELECT account_id, 'known' FROM stored_rows
    UNION ALL SELECT account_id, 'history' FROM (FROM listed EXCEPT SELECT account_id, activity_ids FROM activities)
    UNION ALL SELECT account_id, 'ledger' FROM (FROM listed EXCEPT SELECT account_id, activity_id FROM activity_ledger)
    UNION ALL SELECT account_id, 'activity call' FROM activity_calls
    UNION ALL SELECT account_id, if(segment_id IS NULL, 'placeholder', 'effort') FROM new_efforts
    UNION ALL SELECT account_id, 'effort call' FROM effort_calls
    UNION ALL SELECT account_id, 'detail' FROM (
        SELECT account_id, returned_segment FROM effort_answers JOIN effort_calls USING (account_id, request_key)
        EXCEPT SELECT account_id, returned_segment FROM segment_details)
)
SELECT account_id,
       count(*) FILTER (kind = 'history') AS activities_added,
       count(*) FILTER (kind = 'ledger') AS ledger_added,
       count(*) FILTER (kind = 'activity call') AS activity_calls,
       count(*) FILTER (kind = 'effort') AS efforts_added,
       count(*) FILTER (kind = 'placeholder') AS placeholders_added,
       count(*) FILTER (kind = 'effort call') AS effort_calls,
       count(*) FILTER (kind = 'detail') AS details_added
FROM events GROUP BY account_id
