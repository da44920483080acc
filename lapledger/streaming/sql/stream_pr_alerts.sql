SELECT response_id, account_id, segment_name, segement_distance AS segment_distance, segment_pr_time AS pr_time,
       min(segment_pr_time) OVER (
           PARTITION BY account_id, segment_name, segement_distance ORDER BY response_id NULLS FIRST
           ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS previous_best
FROM (FROM usable_efforts UNION ALL BY NAME FROM segment_details)
WHERE segment_name IS NOT NULL AND segement_distance IS NOT NULL AND segment_pr_time > 0
QUALIFY response_id IS NOT NULL AND pr_time < previous_best
