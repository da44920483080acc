WITH RECURSIVE spans AS (
    SELECT account_id, activity_ids, distance, epoch(started_at) AS began, epoch(started_at) + elapsed_time AS ended
    FROM dated_activities WHERE elapsed_time > 0
), links AS (
    SELECT a.activity_ids AS one, b.activity_ids AS other
    FROM spans a JOIN spans b ON a.account_id = b.account_id AND a.began < b.ended AND b.began < a.ended
), reached AS (
    SELECT one, other FROM links
    UNION SELECT r.one, l.other FROM reached r JOIN links l ON l.one = r.other
), grouped AS (
    SELECT one AS activity_ids, min(other) AS group_id, count(*) AS group_size FROM reached GROUP BY one
)
SELECT activity_ids, account_id, group_id, group_size,
       row_number() OVER (PARTITION BY group_id ORDER BY distance DESC NULLS LAST, activity_ids) = 1 AS is_kept
FROM spans JOIN grouped USING (activity_ids) WHERE group_size >= 2
