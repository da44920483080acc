WITH per_key AS (
    SELECT table_name, account_id, count(*) AS old, count(kept_at) AS kept, max(kept_at) AS kept_at
    FROM (SELECT *, CASE WHEN ingested_at <= '2024-06-01T00:00:00Z' THEN ingested_at END AS kept_at FROM stored_rows)
    GROUP BY table_name, account_id, row_key
)
SELECT table_name, account_id, sum(old)::BIGINT AS rows_before, sum(old - kept)::BIGINT AS rows_removed,
       sum(kept)::BIGINT AS rows_after, count(*) FILTER (kept = 0) AS keys_reopened, max(kept_at) AS newest_kept_at
FROM per_key GROUP BY ALL
