WITH latest_runs AS (
    SELECT account_id, run_id FROM usable_listings
    QUALIFY row_number() OVER (PARTITION BY account_id ORDER BY fetched_at DESC, response_id DESC) = 1
), listed AS (
    SELECT DISTINCT account_id, activity_ids FROM sightings JOIN latest_runs USING (account_id, run_id)
), counted AS (
    SELECT account_id, activity_id, 'ledger before' AS kind FROM activity_ledger
    UNION ALL SELECT account_id, activity_id, 'ledger after'
    FROM activity_ledger ANTI JOIN latest_runs USING (account_id)
    UNION ALL SELECT *, 'ledger after' FROM listed
    UNION ALL SELECT account_id, activity_ids, 'history before' FROM activities
    UNION ALL SELECT *, 'history added' FROM listed ANTI JOIN activities USING (account_id, activity_ids)
)
SELECT account_id, activity_id,
       count(*) FILTER (kind = 'ledger before') AS ledger_rows_before,
       count(*) FILTER (kind = 'ledger after') AS ledger_rows_after,
       count(*) FILTER (kind = 'history before') AS history_rows_before,
       count(*) FILTER (kind LIKE 'history%') AS history_rows_after
FROM counted GROUP BY account_id, activity_id
