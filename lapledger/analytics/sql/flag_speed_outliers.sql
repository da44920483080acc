WITH measured AS (
    SELECT activity_ids, account_id, sport_type, distance / moving_time AS speed
    FROM unique_activities WHERE sport_type IS NOT NULL AND distance > 0 AND moving_time > 0
), centred AS (
    SELECT *, median(speed) OVER (PARTITION BY sport_type) AS median_speed FROM measured
), spread AS (
    SELECT *, median(abs(speed - median_speed)) OVER (PARTITION BY sport_type) AS deviation FROM centred
)
SELECT *, (speed - median_speed) / deviation AS score FROM spread WHERE deviation > 0 AND abs(score) > 5
