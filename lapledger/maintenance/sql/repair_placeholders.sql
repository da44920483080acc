WITH marked AS (
    SELECT account_id, activity_id, count(*) FILTER (segment_id IS NULL) AS placeholders, count(segment_id) AS stored
    FROM segment_efforts GROUP BY ALL HAVING placeholders > 0
), found AS (
    SELECT account_id, activity_id, count(DISTINCT segment_id) AS efforts
    FROM answered_efforts WHERE activity_id = request_key GROUP BY ALL
)
SELECT account_id, activity_id,
       CASE WHEN stored > 0 THEN 'removed' WHEN efforts > 0 THEN 'replaced' ELSE 'kept' END AS action,
       if(action = 'kept', 0, placeholders) AS placeholders_removed,
       if(action = 'replaced', efforts, 0) AS efforts_added
FROM marked LEFT JOIN found USING (account_id, activity_id)
