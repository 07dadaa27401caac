SELECT field,
    CASE WHEN kind = 'VARCHAR' THEN 'string'
         WHEN kind IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
         ELSE lower(kind) END AS json_type,
    count(*) AS records, count(DISTINCT response_id) AS responses,
    min(fetched_at) AS first_seen, max(fetched_at) AS last_seen
FROM (SELECT DISTINCT * FROM $response_fields) WHERE field IS NOT NULL GROUP BY ALL
