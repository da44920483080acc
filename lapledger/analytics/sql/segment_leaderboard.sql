SELECT segment_name, segment_distance, account_id, (rank() OVER (w ORDER BY pr_time))::INT AS place, pr_time,
       pr_time - min(pr_time) OVER w AS gap_seconds, count(*) OVER w AS field_size
FROM (SELECT segment_name, segment_distance, account_id, min(segment_pr_time) AS pr_time
      FROM segment_rows WHERE segment_pr_time > 0 GROUP BY ALL)
WINDOW w AS (PARTITION BY segment_name, segment_distance)
QUALIFY place <= 10
