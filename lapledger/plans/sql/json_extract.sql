SELECT r.response_id, r.account_id, r.request_key, u.response_id IS NOT NULL AS usable,
       len(u.elements)::INT AS effort_count, (u.elements[1] ->> 'id')::BIGINT AS first_effort
FROM responses r LEFT JOIN usable_activities u ON u.response_id = r.response_id
WHERE r.endpoint = 'activity'
