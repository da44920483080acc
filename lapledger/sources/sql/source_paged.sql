WITH pages AS (
    SELECT * FROM usable_listings WHERE page_no >= 1
    QUALIFY row_number() OVER (
        PARTITION BY account_id, run_id, page_no ORDER BY fetched_at DESC, response_id DESC) = 1
), pages_read AS (
    SELECT * FROM pages p
    WHERE page_no - 1 = (SELECT count(*) FROM pages q WHERE q.account_id = p.account_id AND q.run_id = p.run_id
                                                        AND q.page_no < p.page_no AND q.length >= 200)
), flagged AS (
    SELECT response_id, bool_or(length < 200) OVER (PARTITION BY account_id, run_id) AS complete FROM pages_read
)
SELECT account_id, run_id, page_no, position, activity_ids AS activity_id, complete
FROM sightings JOIN flagged USING (response_id)
