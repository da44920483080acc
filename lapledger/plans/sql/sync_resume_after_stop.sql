WITH listed AS (
    SELECT account_id, activity_ids AS request_key FROM first_sightings
), unexpanded AS (
    FROM listed UNION SELECT account_id, activity_id FROM activity_ledger
    EXCEPT SELECT account_id, activity_id FROM segment_efforts
), second_calls AS (
    FROM unexpanded QUALIFY row_number() OVER (PARTITION BY account_id ORDER BY request_key DESC) <= 99
), third_calls AS (
    FROM (FROM unexpanded
          EXCEPT SELECT account_id, activity_id FROM unstored_efforts JOIN second_calls USING (account_id, request_key))
    QUALIFY row_number() OVER (PARTITION BY account_id ORDER BY request_key DESC) <= 99
), new_efforts AS (
    SELECT DISTINCT account_id, segment_id, activity_id
    FROM unstored_efforts JOIN (FROM second_calls UNION FROM third_calls) USING (account_id, request_key)
), effort_calls AS (
    SELECT account_id, segment_id AS request_key
    FROM (SELECT account_id, segment_id FROM segment_efforts UNION SELECT account_id, segment_id FROM new_efforts
          EXCEPT SELECT account_id, returned_segment FROM segment_details)
    LEFT JOIN (SELECT account_id, count(*) AS spent FROM third_calls GROUP BY 1) USING (account_id)
    WHERE segment_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY account_id ORDER BY segment_id DESC) <= 99 - coalesce(spent, 0)
), final_rows AS (
    SELECT table_name, account_id, true AS old FROM stored_rows
    UNION ALL SELECT 'activities', account_id, false
    FROM (FROM listed EXCEPT SELECT account_id, activity_ids FROM activities)
    UNION ALL SELECT 'activity_ledger', account_id, false
    FROM (FROM listed EXCEPT SELECT account_id, activity_id FROM activity_ledger)
    UNION ALL SELECT 'segment_efforts', account_id, false FROM new_efforts
    UNION ALL SELECT 'segment_details', account_id, false FROM (
        SELECT account_id, returned_segment FROM effort_answers JOIN effort_calls USING (account_id, request_key)
        EXCEPT SELECT account_id, returned_segment FROM segment_details)
)
SELECT table_name, account_id, count(*) FILTER (old) AS rows_before, count(*) AS rows_after
FROM final_rows GROUP BY ALL
