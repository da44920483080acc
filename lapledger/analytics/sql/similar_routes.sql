WITH routes AS (
    SELECT min(returned_activity) AS id, len(route) AS size, unnest(route) AS segment
    FROM (SELECT returned_activity, list_sort(list((segment_name, segment_distance))) AS route
          FROM coverage GROUP BY ALL)
    WHERE len(route) >= 3 GROUP BY route
)
SELECT a.id AS route_a, b.id AS route_b, count(*) AS shared, count(*) / (a.size + b.size - count(*)) AS similarity
FROM routes a JOIN routes b ON a.segment = b.segment AND a.id < b.id
GROUP BY a.id, b.id, a.size, b.size HAVING 5 * count(*) >= 4 * (a.size + b.size - count(*))
