WITH routes AS (
    SELECT account_id, returned_activity, list_sort(list((segment_name, segment_distance))) AS route,
           sum(segment_distance) AS route_distance
    FROM (SELECT DISTINCT account_id, returned_activity, segment_name, segment_distance
          FROM segment_rows WHERE returned_activity IS NOT NULL)
    GROUP BY ALL
)
SELECT account_id, min(returned_activity) AS first_activity, max(returned_activity) AS last_activity,
       count(*) AS activity_count, len(route) AS segment_count, min(route_distance) AS route_distance
FROM routes WHERE len(route) >= 2 GROUP BY account_id, route HAVING count(*) >= 2
