WITH numbered AS (
    SELECT *, row_number() OVER w AS n, first(ingested_at) OVER w AS kept_at
    FROM stored_rows WINDOW w AS (PARTITION BY table_name, account_id, row_key ORDER BY ingested_at)
)
SELECT table_name, account_id, count(*) AS rows_before, count(*) FILTER (n = 1) AS rows_after,
       count(*) FILTER (n > 1 AND ingested_at = kept_at) AS copies_dropped,
       count(*) FILTER (ingested_at > kept_at) AS rewrites_dropped, max(kept_at) AS newest_kept_at
FROM numbered GROUP BY ALL
