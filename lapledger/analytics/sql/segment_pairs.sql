WITH counted AS (
    SELECT *, count(*) OVER (PARTITION BY segment_name, segment_distance) AS n FROM coverage
)
SELECT a.segment_name AS name_a, a.segment_distance AS distance_a,
       b.segment_name AS name_b, b.segment_distance AS distance_b, count(*) AS shared, a.n AS count_a, b.n AS count_b,
       count(*) * (SELECT count(DISTINCT returned_activity) FROM coverage) / a.n / b.n AS lift
FROM counted a JOIN counted b USING (returned_activity)
WHERE (a.segment_name, a.segment_distance) < (b.segment_name, b.segment_distance)
GROUP BY 1, 2, 3, 4, a.n, b.n HAVING count(*) >= 3
