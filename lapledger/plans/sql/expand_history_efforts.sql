WITH called AS (
    FROM (SELECT account_id, activity_ids AS request_key FROM activities
          EXCEPT SELECT account_id, activity_id FROM segment_efforts)
    QUALIFY row_number() OVER (PARTITION BY account_id ORDER BY request_key DESC) <= 99
), added AS (
    SELECT DISTINCT account_id, segment_id, activity_id
    FROM unstored_efforts JOIN called USING (account_id, request_key)
), counts AS (
    SELECT account_id, history_rows,
           (SELECT count(*) FROM called c WHERE c.account_id = h.account_id) AS calls,
           (SELECT count(segment_id) FROM added a WHERE a.account_id = h.account_id) AS efforts_added,
           (SELECT count(*) FROM added a
            WHERE a.account_id = h.account_id AND segment_id IS NULL) AS placeholders_added,
           (SELECT count(*) FROM segment_efforts s WHERE s.account_id = h.account_id) AS rows_before
    FROM (SELECT account_id, count(*) AS history_rows FROM activities GROUP BY 1) h
)
SELECT *, rows_before + efforts_added + placeholders_added AS rows_after FROM counts
