SELECT account_id, date_trunc('week', timezone('UTC', try_cast(start_date AS TIMESTAMPTZ)))::DATE AS week_start,
       coalesce(sport_type, 'unknown') AS sport, count(*) AS activity_count,
       coalesce(sum(distance), 0) AS total_distance, coalesce(sum(moving_time), 0)::BIGINT AS total_moving_time
FROM latest_sightings
WHERE regexp_full_match(start_date, '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):\d\d:\d\d(Z|[+-]\d\d:\d\d)')
  AND week_start IS NOT NULL
GROUP BY ALL
