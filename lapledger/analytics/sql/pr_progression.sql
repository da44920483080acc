WITH days AS (
    SELECT account_id, segment_name, segment_distance, pr_day, min(segment_pr_time) AS pr_time
    FROM segment_rows WHERE pr_day IS NOT NULL AND segment_pr_time > 0 GROUP BY ALL
)
SELECT *, lag(pr_time) OVER w - pr_time AS seconds_gained, (pr_day - lag(pr_day) OVER w)::INT AS days_since
FROM days d
WHERE NOT EXISTS (
    SELECT 1 FROM days e
    WHERE e.account_id = d.account_id AND e.segment_name = d.segment_name AND e.segment_distance = d.segment_distance
      AND e.pr_day < d.pr_day AND e.pr_time <= d.pr_time)
WINDOW w AS (PARTITION BY account_id, segment_name, segment_distance ORDER BY pr_day)
