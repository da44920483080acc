WITH waits AS (
    SELECT 'listed' AS stage, started_at AS began, ingested_at AS ended FROM dated_activities
    UNION ALL SELECT 'expanded', min(a.ingested_at), min(e.ingested_at)
    FROM activities a JOIN segment_efforts e ON activity_id = activity_ids GROUP BY activity_id
    UNION ALL SELECT 'detailed', min(e.ingested_at), min(d.ingested_at)
    FROM segment_efforts e JOIN segment_details d ON returned_segment = segment_id GROUP BY segment_id
), months AS (
    SELECT stage, date_trunc('month', timezone('UTC', ended))::DATE AS month_start, count(*) AS items,
           list_sort(list((micros - (micros % 1000000 + 1000000) % 1000000) // 1000000)) AS lags
    FROM (SELECT *, epoch_us(ended) - epoch_us(began) AS micros FROM waits) GROUP BY ALL
)
SELECT stage, month_start, items, lags[(items * 50 + 99) // 100] AS p50_seconds,
       lags[(items * 95 + 99) // 100] AS p95_seconds, lags[items] AS max_seconds
FROM months
