WITH objects AS (
    FROM (SELECT endpoint, fetched_at, e AS record FROM listing_elements
          UNION ALL SELECT endpoint, fetched_at, body::JSON FROM well_formed WHERE endpoint <> 'listing')
    WHERE json_type(record) = 'OBJECT'
), fields AS (
    SELECT endpoint, fetched_at, unnest(json_keys(record)) AS field_name, unnest(json_type(record, '$.*')) AS kind
    FROM objects
)
SELECT endpoint, field_name,
       CASE WHEN kind IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number' WHEN kind = 'VARCHAR' THEN 'string'
            ELSE lower(kind) END AS json_type,
       count(*) AS records, min(fetched_at) AS first_seen, max(fetched_at) AS last_seen
FROM fields GROUP BY ALL
