WITH days AS (
    SELECT table_name, timezone('UTC', ingested_at)::DATE AS ingest_day,
           count(*) AS rows_added, count(*) FILTER (n = 1) AS keys_added
    FROM (SELECT *, row_number() OVER (PARTITION BY table_name, row_key ORDER BY ingested_at) AS n FROM stored_rows)
    GROUP BY ALL
)
SELECT *, (sum(rows_added) OVER w)::BIGINT AS total_rows, (sum(keys_added) OVER w)::BIGINT AS total_keys
FROM days WINDOW w AS (PARTITION BY table_name ORDER BY ingest_day)
