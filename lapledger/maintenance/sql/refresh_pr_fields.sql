WITH reports AS (
    FROM usable_efforts WHERE segment_pr_time IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY account_id, segment_name, segement_distance ORDER BY fetched_at DESC, response_id DESC) = 1
)
SELECT d.returned_segment, account_id, d.segment_pr_date AS old_pr_date, d.segment_pr_time AS old_pr_time,
       r.segment_pr_date AS new_pr_date, r.segment_pr_time AS new_pr_time, r.fetched_at AS reported_at
FROM unique_details d JOIN reports r USING (account_id, segment_name, segement_distance)
WHERE r.fetched_at > d.ingested_at
  AND (r.segment_pr_date IS DISTINCT FROM d.segment_pr_date OR r.segment_pr_time IS DISTINCT FROM d.segment_pr_time)
