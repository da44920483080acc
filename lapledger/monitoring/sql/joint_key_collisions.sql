SELECT activity_segment_jointid, segment_id, activity_id,
       count(*) OVER (PARTITION BY activity_segment_jointid) AS pairs, count(*) AS row_count
FROM segment_efforts GROUP BY activity_segment_jointid, segment_id, activity_id
QUALIFY pairs >= 2
