SELECT account_id, returned_segment, segment_name, returned_activity, activity_name, activity_type,
       segment_elevation_high, segment_elevation_low, segment_distance, activity_max_speed, activity_avg_speed,
       activity_started_at, pr_day AS pr_date, segment_pr_time, ingest_file_name, ingested_at
FROM typed_details
