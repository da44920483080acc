WITH listed AS (
    SELECT account_id, activity_ids AS activity_id FROM first_sightings
), events AS (
    SELECT account_id, 'known' AS kind, NULL::TIMESTAMPTZ AS since FROM listing_responses
    UNION ALL SELECT account_id, 'known', NULL FROM activity_ledger
    UNION ALL SELECT account_id, 'known', NULL FROM segment_efforts
    UNION ALL SELECT account_id, 'unstored', NULL FROM listed ANTI JOIN activity_ledger USING (account_id, activity_id)
    UNION ALL SELECT account_id, 'activity', NULL
    FROM (FROM listed UNION SELECT account_id, activity_id FROM activity_ledger
          EXCEPT SELECT account_id, activity_id FROM segment_efforts)
    UNION ALL SELECT account_id, 'effort', NULL FROM pending_efforts
    UNION ALL SELECT l.account_id, 'waiting', ingested_at
    FROM activity_ledger l JOIN pending_activities p ON p.account_id = l.account_id AND request_key = activity_id
    UNION ALL SELECT e.account_id, 'waiting', ingested_at
    FROM segment_efforts e JOIN pending_efforts p ON p.account_id = e.account_id AND request_key = segment_id
)
SELECT account_id, count(*) FILTER (kind = 'unstored') AS unstored_activities,
       count(*) FILTER (kind = 'activity') AS pending_activities, count(*) FILTER (kind = 'effort') AS pending_efforts,
       min(since) AS waiting_since, ceil(count(*) FILTER (kind IN ('activity', 'effort')) / 99)::BIGINT AS runs_needed,
       ceil(runs_needed / 10)::BIGINT AS days_needed
FROM events GROUP BY account_id
