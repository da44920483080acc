WITH history AS (
    SELECT account_id, activity_ids AS activity_id FROM activities
), offending AS (
    SELECT 'ledger_without_history' AS problem, account_id, activity_id AS subject_id
    FROM activity_ledger ANTI JOIN history USING (account_id, activity_id)
    UNION ALL SELECT 'history_without_ledger', account_id, activity_id
    FROM history ANTI JOIN activity_ledger USING (account_id, activity_id)
    UNION ALL SELECT 'efforts_without_ledger', account_id, activity_id
    FROM segment_efforts ANTI JOIN activity_ledger USING (account_id, activity_id)
    UNION ALL SELECT 'placeholder_beside_efforts', account_id, activity_id
    FROM segment_efforts SEMI JOIN (FROM segment_efforts WHERE segment_id IS NOT NULL) USING (account_id, activity_id)
    WHERE segment_id IS NULL
    UNION ALL SELECT 'detail_without_effort', account_id, returned_segment
    FROM segment_details d ANTI JOIN segment_efforts e
        ON e.account_id = d.account_id AND e.segment_id = d.returned_segment AND e.activity_id = d.returned_activity
)
SELECT *, count(*) AS row_count FROM offending GROUP BY ALL
