WITH distinct_rows AS (
    SELECT 'activity_ledger' AS table_name, *, count(*) AS copies FROM activity_ledger GROUP BY ALL
    UNION ALL BY NAME SELECT 'activities' AS table_name, *, count(*) AS copies FROM activities GROUP BY ALL
    UNION ALL BY NAME SELECT 'segment_efforts' AS table_name, *, count(*) AS copies FROM segment_efforts GROUP BY ALL
    UNION ALL BY NAME SELECT 'segment_details' AS table_name, *, count(*) AS copies FROM segment_details GROUP BY ALL
)
SELECT table_name, account_id,
       sum(if(ingested_at < '2024-06-01T00:00:00Z', copies, 0))::BIGINT AS rows_replaced,
       sum(if(ingested_at < '2024-06-01T00:00:00Z', 1, copies))::BIGINT AS rows_current,
       rows_current AS rows_plain, max(ingested_at) AS newest_ingested_at
FROM distinct_rows GROUP BY table_name, account_id
