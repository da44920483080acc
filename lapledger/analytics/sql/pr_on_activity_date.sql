SELECT returned_segment, account_id, returned_activity, activity_day, pr_day, segment_pr_time,
       coalesce(activity_day = pr_day, false) AS pr_on_date
FROM unique_details
