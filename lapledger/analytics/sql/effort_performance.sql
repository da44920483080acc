WITH newest AS (
    SELECT u.*,
           CASE WHEN json_type(body, '$.elapsed_time') IN ('BIGINT', 'UBIGINT')
                THEN try_cast(body ->> '$.elapsed_time' AS BIGINT) END AS elapsed_time
    FROM usable_efforts u JOIN well_formed w ON w.endpoint = 'effort' AND w.response_id = u.response_id
    QUALIFY row_number() OVER (
        PARTITION BY u.account_id, returned_segment ORDER BY u.fetched_at DESC, u.response_id DESC) = 1
)
SELECT account_id, returned_segment AS effort_id, returned_activity AS activity_id, segment_name,
       segement_distance AS segment_distance, elapsed_time, segement_distance / elapsed_time AS speed,
       CASE WHEN segment_pr_time > 0 THEN elapsed_time - segment_pr_time END AS seconds_behind_pr,
       rank() OVER (PARTITION BY account_id, segment_name, segement_distance ORDER BY elapsed_time) AS personal_rank,
       count(*) OVER field AS field_size,
       (rank() OVER (field ORDER BY elapsed_time DESC) - 1) / count(*) OVER field AS share_slower
FROM newest WHERE segment_name IS NOT NULL AND segement_distance > 0 AND elapsed_time > 0
WINDOW field AS (PARTITION BY segment_name, segement_distance)
