SELECT DISTINCT account_id, activity_ids AS activity_id FROM sightings
