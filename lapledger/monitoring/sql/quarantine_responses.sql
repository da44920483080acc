SELECT endpoint, response_id, r.account_id, r.status, r.fetched_at,
       CASE WHEN r.status IS NULL THEN 'no_answer'
            WHEN r.status = 429 THEN 'rate_limited'
            WHEN r.status <> 200 THEN 'http_error'
            WHEN coalesce(r.body, '') = '' THEN 'empty'
            WHEN w.body IS NULL THEN 'malformed'
            ELSE 'wrong_shape' END AS reason
FROM responses r
ANTI JOIN usable_responses USING (endpoint, response_id)
LEFT JOIN well_formed w USING (endpoint, response_id)
