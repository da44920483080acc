WITH RECURSIVE segments AS (
    SELECT segment_name, segment_distance, min(returned_segment) AS first_effort,
           row_number() OVER (ORDER BY segment_name, segment_distance) AS node
    FROM segment_rows GROUP BY segment_name, segment_distance
), visits AS (
    SELECT returned_activity, node FROM coverage JOIN segments USING (segment_name, segment_distance)
), links AS (
    SELECT DISTINCT a.node AS one, b.node AS other FROM visits a JOIN visits b USING (returned_activity)
), labels (node, network) USING KEY (node) AS (
    SELECT node, node FROM segments
    UNION ALL
    SELECT k.node, min(changed.network)
    FROM labels changed JOIN links ON one = changed.node JOIN recurring.labels k ON k.node = other
    WHERE changed.network < k.network GROUP BY k.node
)
SELECT segment_name, segment_distance, min(first_effort) OVER (PARTITION BY network) AS network_id,
       count(*) OVER (PARTITION BY network) AS network_size
FROM segments JOIN labels USING (node)
