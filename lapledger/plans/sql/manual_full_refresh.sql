WITH latest_runs AS (
    SELECT account_id, run_id FROM usable_listings
    QUALIFY row_number() OVER (PARTITION BY account_id ORDER BY fetched_at DESC, response_id DESC) = 1
), listed AS (
    SELECT DISTINCT account_id, activity_ids AS request_key FROM sightings JOIN latest_runs USING (account_id, run_id)
), activity_calls AS (
    FROM listed UNION SELECT account_id, activity_ids FROM activities
    EXCEPT SELECT account_id, activity_id FROM segment_efforts
), new_efforts AS (
    SELECT DISTINCT account_id, segment_id, activity_id
    FROM unstored_efforts JOIN activity_calls USING (account_id, request_key)
), effort_calls AS (
    SELECT account_id, segment_id AS request_key FROM segment_efforts
    UNION SELECT account_id, segment_id FROM new_efforts
), counted AS (
    SELECT table_name, account_id,
           if(table_name = 'segment_details' OR table_name = 'activity_ledger' AND run_id IS NOT NULL,
              'replaced', 'kept') AS kind
    FROM stored_rows LEFT JOIN latest_runs USING (account_id)
    UNION ALL SELECT 'activity_ledger', account_id, 'new' FROM listed
    UNION ALL SELECT 'activities', account_id, 'new'
    FROM (FROM listed EXCEPT SELECT account_id, activity_ids FROM activities)
    UNION ALL SELECT 'segment_efforts', account_id, 'new' FROM new_efforts
    UNION ALL SELECT 'segment_details', account_id, 'new' FROM (
        SELECT DISTINCT account_id, returned_segment
        FROM effort_answers JOIN effort_calls USING (account_id, request_key))
)
SELECT table_name, account_id, count(*) FILTER (kind <> 'new') AS rows_before,
       count(*) FILTER (kind <> 'replaced') AS rows_after, count(*) FILTER (kind = 'new') AS rows_new
FROM counted GROUP BY ALL
