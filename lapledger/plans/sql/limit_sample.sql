SELECT account_id, activity_ids, row_number() OVER (PARTITION BY account_id ORDER BY activity_ids DESC)::INT AS rank
FROM first_sightings
QUALIFY rank <= 10
