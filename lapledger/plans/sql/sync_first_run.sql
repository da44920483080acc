WITH activity_calls AS (
    SELECT account_id, activity_ids AS request_key FROM first_sightings
    QUALIFY row_number() OVER (PARTITION BY account_id ORDER BY activity_ids DESC) <= 99
), efforts AS (
    SELECT DISTINCT account_id, activity_id, segment_id
    FROM answered_efforts JOIN activity_calls USING (account_id, request_key)
), effort_calls AS (
    SELECT account_id, request_key
    FROM (SELECT DISTINCT account_id, segment_id AS request_key FROM efforts WHERE segment_id IS NOT NULL)
    JOIN (SELECT account_id, count(*) AS spent FROM activity_calls GROUP BY 1) USING (account_id)
    QUALIFY row_number() OVER (PARTITION BY account_id ORDER BY request_key DESC) <= 99 - spent
), details AS (
    SELECT account_id, returned_activity, returned_segment
    FROM effort_answers JOIN effort_calls USING (account_id, request_key)
    QUALIFY row_number() OVER (
        PARTITION BY account_id, returned_segment ORDER BY fetched_at DESC, response_id DESC) = 1
)
SELECT 'activity_ledger' AS table_name, account_id, activity_ids AS activity_id, NULL::BIGINT AS effort_id,
       'activity_ids' AS ingest_file_name
FROM first_sightings
UNION ALL SELECT 'activities', account_id, activity_ids, NULL, 'activity_information' FROM first_sightings
UNION ALL SELECT 'segment_efforts', *, 'segment_efforts_ids' FROM efforts
UNION ALL SELECT 'segment_details', *, 'segment_details' FROM details
