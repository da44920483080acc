WITH key_columns (table_name, key_column) AS (
    VALUES ('activity_ledger', 'activity_id'), ('activities', 'activity_ids'), ('segment_efforts', 'activity_id'),
           ('segment_efforts', 'segment_id'), ('segment_efforts', 'activity_segment_jointid'),
           ('segment_details', 'returned_segment')
), key_values (table_name, key_column, value) AS (
    SELECT 'activity_ledger', 'activity_id', [activity_id::VARCHAR] FROM activity_ledger
    UNION ALL SELECT 'activities', 'activity_ids', [activity_ids::VARCHAR] FROM activities
    UNION ALL SELECT 'segment_efforts', 'activity_id', [activity_id::VARCHAR] FROM segment_efforts
    UNION ALL SELECT 'segment_efforts', 'segment_id', [segment_id::VARCHAR] FROM segment_efforts
    UNION ALL SELECT 'segment_efforts', 'activity_segment_jointid', [activity_segment_jointid] FROM segment_efforts
    UNION ALL SELECT 'segment_details', 'returned_segment', [returned_segment::VARCHAR] FROM segment_details
)
SELECT table_name, key_column, count(value) AS row_count, count(DISTINCT value) AS distinct_keys,
       count(value) - count(value[1]) AS null_keys
FROM key_columns LEFT JOIN key_values USING (table_name, key_column) GROUP BY ALL
