WITH seen AS (
    SELECT *, struct_pack(start_date, activity_name, distance, moving_time, elapsed_time,
                          sport_type, total_elevation_gain) AS fields
    FROM sightings
), compared AS (
    SELECT *, row_number() OVER w AS sighting_no, count(*) OVER (PARTITION BY account_id, activity_ids) AS total,
           fields IS DISTINCT FROM lag(fields) OVER w AS starts
    FROM seen WINDOW w AS (PARTITION BY account_id, activity_ids ORDER BY fetched_at, response_id, position)
)
SELECT account_id, activity_ids, (row_number() OVER w)::INT AS version_no, fields.*,
       coalesce(lead(sighting_no) OVER w, total + 1) - sighting_no AS sightings,
       fetched_at AS valid_from, lead(fetched_at) OVER w AS valid_to
FROM compared WHERE starts
WINDOW w AS (PARTITION BY account_id, activity_ids ORDER BY sighting_no)
