-- Definitions that precede every query's SQL. DuckDB evaluates only those that a query uses.
WITH
responses AS (
    SELECT DISTINCT 'listing' AS endpoint, 1 AS endpoint_no, * FROM listing_responses
    UNION ALL BY NAME SELECT DISTINCT 'activity' AS endpoint, 2 AS endpoint_no, * FROM activity_responses
    UNION ALL BY NAME SELECT DISTINCT 'effort' AS endpoint, 3 AS endpoint_no, * FROM effort_responses
),
-- DuckDB accepts trailing commas, NaN and Infinity outside strings, which JSON doesn't.
well_formed AS MATERIALIZED (
    SELECT * FROM responses
    WHERE status = 200 AND json_valid(body)
      AND NOT regexp_matches(regexp_replace(body, '"([^"\\]|\\.)*"', '""', 'g'), '(?i),\s*[\]}]|nan|inf')
),
listing_elements AS (
    SELECT * EXCLUDE (body, elements), unnest(elements) AS e, generate_subscripts(elements, 1)::INT AS position
    FROM (SELECT *, json_extract(body, '$[*]') AS elements FROM well_formed WHERE endpoint = 'listing')
),
usable_listings AS (
    SELECT *, json_array_length(body) AS length FROM well_formed
    WHERE endpoint = 'listing' AND json_type(body) = 'ARRAY' AND response_id NOT IN (
        SELECT response_id FROM listing_elements
        WHERE NOT (
            list_has_all(['NULL', 'OBJECT'], [json_type(e)])
            AND list_has_all(['NULL', 'BIGINT', 'UBIGINT'], json_type(e, ['id', 'moving_time', 'elapsed_time']))
            AND list_has_all(['NULL', 'BIGINT', 'UBIGINT', 'DOUBLE'],
                    json_type(e, ['distance', 'total_elevation_gain']))
            AND list_has_all(['NULL', 'VARCHAR'], json_type(e, ['start_date', 'name', 'sport_type']))
        )
    )
),
sightings AS (
    SELECT response_id, account_id, run_id, page_no, fetched_at, position,
           try_cast(e ->> 'id' AS BIGINT) AS activity_ids,
           e ->> 'start_date' AS start_date,
           e ->> 'name' AS activity_name,
           try_cast(e ->> 'distance' AS DOUBLE) AS distance,
           try_cast(e ->> 'moving_time' AS BIGINT) AS moving_time,
           try_cast(e ->> 'elapsed_time' AS BIGINT) AS elapsed_time,
           e ->> 'sport_type' AS sport_type,
           try_cast(e ->> 'total_elevation_gain' AS DOUBLE) AS total_elevation_gain,
           try_cast(e ->> 'average_heartrate' AS DOUBLE) AS average_heartrate,
           try_cast(e ->> 'commute' AS BOOLEAN) AS commute
    FROM listing_elements SEMI JOIN usable_listings USING (response_id)
    WHERE (e ->> 'id') IS NOT NULL
),
first_sightings AS (
    SELECT * FROM sightings
    QUALIFY row_number() OVER (PARTITION BY account_id, activity_ids ORDER BY fetched_at, response_id, position) = 1
),
latest_sightings AS (
    SELECT * FROM sightings
    QUALIFY row_number() OVER (
        PARTITION BY account_id, activity_ids ORDER BY fetched_at DESC, response_id DESC, position DESC) = 1
),
usable_activities AS (
    SELECT *, json_extract(body, '$.segment_efforts[*]') AS elements FROM well_formed
    WHERE endpoint = 'activity' AND json_type(body, '$.segment_efforts') = 'ARRAY'
      AND len(elements) = len(list_filter(elements, lambda e:
              json_type(e, '$.id') IN ('BIGINT', 'UBIGINT') AND json_type(e, '$.activity.id') IN ('BIGINT', 'UBIGINT')))
),
activity_answers AS (
    SELECT * FROM usable_activities
    QUALIFY row_number() OVER (PARTITION BY account_id, request_key ORDER BY fetched_at DESC, response_id DESC) = 1
),
announced_efforts AS (
    SELECT DISTINCT response_id, account_id, request_key, fetched_at,
           try_cast(e ->> '$.id' AS BIGINT) AS segment_id, try_cast(e ->> '$.activity.id' AS BIGINT) AS activity_id
    FROM (SELECT *, unnest(elements) AS e FROM usable_activities)
),
-- The efforts and placeholders of each requested activity's newest usable response.
answered_efforts AS (
    SELECT account_id, request_key, segment_id::VARCHAR || activity_id::VARCHAR AS activity_segment_jointid,
           segment_id, activity_id
    FROM announced_efforts SEMI JOIN activity_answers USING (response_id)
    UNION ALL
    SELECT account_id, request_key, request_key::VARCHAR, NULL, request_key FROM activity_answers
    WHERE response_id NOT IN (SELECT response_id FROM announced_efforts WHERE activity_id = request_key)
),
unstored_efforts AS (
    SELECT * FROM answered_efforts a
    WHERE NOT EXISTS (
        SELECT 1 FROM segment_efforts s
        WHERE s.account_id = a.account_id AND s.activity_id = a.activity_id
          AND s.segment_id IS NOT DISTINCT FROM a.segment_id)
),
usable_efforts AS (
    SELECT response_id, request_key, fetched_at, account_id,
           try_cast(body ->> '$.id' AS BIGINT) AS returned_segment,
           body ->> '$.name' AS segment_name,
           try_cast(body ->> '$.activity.id' AS BIGINT) AS returned_activity,
           body ->> '$.activity.name' AS activity_name,
           body ->> '$.activity.type' AS activity_type,
           try_cast(body ->> '$.segment.elevation_high' AS DOUBLE) AS segment_elevation_high,
           try_cast(body ->> '$.segment.elevation_low' AS DOUBLE) AS segment_elevation_low,
           try_cast(body ->> '$.segment.distance' AS DOUBLE) AS segement_distance,
           try_cast(body ->> '$.activity.max_speed' AS DOUBLE) AS activity_max_speed,
           try_cast(body ->> '$.activity.average_speed' AS DOUBLE) AS activity_avg_speed,
           body ->> '$.activity.start_date' AS activity_start_date,
           body ->> '$.athlete_segment_stats.pr_date' AS segment_pr_date,
           try_cast(body ->> '$.athlete_segment_stats.pr_elapsed_time' AS BIGINT) AS segment_pr_time
    FROM well_formed
    WHERE endpoint = 'effort' AND json_type(body, '$.id') IN ('BIGINT', 'UBIGINT')
      AND list_has_all(['NULL', 'OBJECT'], json_type(body, ['$.activity', '$.segment', '$.athlete_segment_stats']))
      AND list_has_all(['NULL', 'BIGINT', 'UBIGINT'],
              json_type(body, ['$.activity.id', '$.athlete_segment_stats.pr_elapsed_time']))
      AND list_has_all(['NULL', 'BIGINT', 'UBIGINT', 'DOUBLE'],
              json_type(body, ['$.segment.elevation_high', '$.segment.elevation_low', '$.segment.distance',
                               '$.activity.max_speed', '$.activity.average_speed']))
      AND list_has_all(['NULL', 'VARCHAR'],
              json_type(body, ['$.name', '$.activity.name', '$.activity.type', '$.activity.start_date',
                               '$.athlete_segment_stats.pr_date']))
),
effort_answers AS (
    SELECT * FROM usable_efforts
    QUALIFY row_number() OVER (PARTITION BY account_id, request_key ORDER BY fetched_at DESC, response_id DESC) = 1
),
usable_responses AS (
    SELECT endpoint, response_id FROM usable_listings
    UNION ALL SELECT endpoint, response_id FROM usable_activities
    UNION ALL SELECT 'effort', response_id FROM usable_efforts
),
pending_activities AS (
    SELECT *, row_number() OVER (PARTITION BY account_id ORDER BY request_key DESC) AS call_no
    FROM (SELECT account_id, activity_id AS request_key FROM activity_ledger
          EXCEPT SELECT account_id, activity_id FROM segment_efforts)
),
pending_efforts AS (
    SELECT *, row_number() OVER (PARTITION BY account_id ORDER BY request_key DESC) AS call_no
    FROM (SELECT account_id, segment_id AS request_key FROM segment_efforts WHERE segment_id IS NOT NULL
          EXCEPT SELECT account_id, returned_segment FROM segment_details)
),
stored_rows AS (
    SELECT 'activity_ledger' AS table_name, account_id, [activity_id] AS row_key, ingested_at FROM activity_ledger
    UNION ALL SELECT 'activities', account_id, [activity_ids], ingested_at FROM activities
    UNION ALL SELECT 'segment_efforts', account_id, [segment_id, activity_id], ingested_at FROM segment_efforts
    UNION ALL SELECT 'segment_details', account_id, [returned_segment], ingested_at FROM segment_details
),
-- The stored tables with their date text read.
typed_activities AS (
    SELECT *,
           CASE WHEN regexp_full_match(start_date, '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):\d\d:\d\d(Z|[+-]\d\d:\d\d)')
                THEN try_cast(start_date AS TIMESTAMPTZ) END AS started_at,
           timezone('UTC', started_at)::DATE AS activity_day
    FROM activities
),
unique_activities AS (
    SELECT * FROM typed_activities QUALIFY row_number() OVER (PARTITION BY activity_ids ORDER BY ingested_at) = 1
),
dated_activities AS (
    SELECT *, coalesce(sport_type, 'unknown') AS sport FROM unique_activities WHERE started_at IS NOT NULL
),
typed_details AS (
    SELECT *, segement_distance AS segment_distance,
           CASE WHEN regexp_full_match(activity_start_date,
                                       '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):\d\d:\d\d(Z|[+-]\d\d:\d\d)')
                THEN try_cast(activity_start_date AS TIMESTAMPTZ) END AS activity_started_at,
           timezone('UTC', activity_started_at)::DATE AS activity_day,
           CASE WHEN regexp_full_match(segment_pr_date, '\d{4}-\d\d-\d\d')
                THEN try_cast(segment_pr_date AS DATE) END AS pr_day
    FROM segment_details
),
unique_details AS (
    SELECT * FROM typed_details QUALIFY row_number() OVER (PARTITION BY returned_segment ORDER BY ingested_at) = 1
),
segment_rows AS (
    SELECT * FROM typed_details WHERE segment_name IS NOT NULL AND segment_distance IS NOT NULL
),
coverage AS (
    SELECT DISTINCT returned_activity, segment_name, segment_distance
    FROM segment_rows WHERE returned_activity IS NOT NULL
)
