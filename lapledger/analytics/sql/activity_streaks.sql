WITH streaks AS (
    SELECT account_id, min(activity_day) AS first_day, max(activity_day) AS last_day,
           count(DISTINCT activity_day)::INT AS day_count, count(*) AS activity_count
    FROM (SELECT *, activity_day - (dense_rank() OVER (PARTITION BY account_id ORDER BY activity_day))::INT AS streak
          FROM dated_activities)
    GROUP BY account_id, streak HAVING day_count >= 2
)
SELECT *, row_number() OVER (PARTITION BY account_id ORDER BY day_count DESC, first_day) = 1 AS is_longest FROM streaks
