WITH complete_runs AS (
    SELECT account_id, run_id FROM usable_listings p
    WHERE length < 200 AND page_no >= 1 AND page_no = (
        SELECT count(DISTINCT q.page_no) FROM usable_listings q
        WHERE q.account_id = p.account_id AND q.run_id = p.run_id AND q.page_no BETWEEN 1 AND p.page_no)
), checks AS (
    SELECT account_id, max(started_at) AS checked_at
    FROM (SELECT account_id, run_id, min(fetched_at) AS started_at
          FROM usable_listings SEMI JOIN complete_runs USING (account_id, run_id) GROUP BY ALL)
    GROUP BY ALL
), deleted AS (
    SELECT DISTINCT account_id, activity_id, checked_at FROM activity_ledger l JOIN checks c USING (account_id)
    WHERE ingested_at < checked_at AND NOT EXISTS (
        SELECT 1 FROM sightings s
        WHERE s.account_id = l.account_id AND s.activity_ids = l.activity_id AND s.fetched_at >= c.checked_at)
), all_rows AS (
    SELECT account_id, activity_id, 'ledger' AS kind FROM activity_ledger
    UNION ALL SELECT account_id, activity_ids, 'history' FROM activities
    UNION ALL SELECT account_id, activity_id, 'effort' FROM segment_efforts
    UNION ALL SELECT account_id, returned_activity, 'detail' FROM segment_details
)
SELECT account_id, activity_id, checked_at,
       count(*) FILTER (kind = 'ledger') AS ledger_rows, count(*) FILTER (kind = 'history') AS history_rows,
       count(*) FILTER (kind = 'effort') AS effort_rows, count(*) FILTER (kind = 'detail') AS detail_rows
FROM deleted JOIN all_rows USING (account_id, activity_id) GROUP BY ALL
