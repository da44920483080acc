SELECT account_id, request_key FROM pending_activities
