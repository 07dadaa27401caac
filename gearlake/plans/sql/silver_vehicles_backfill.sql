WITH trims AS (FROM $feed_trims), keys AS (
    SELECT dt_insert, stored, dt_insert = min(dt_insert) OVER (PARTITION BY id) AS is_first
    FROM (SELECT DISTINCT id, dt_insert FROM trims WHERE id IS NOT NULL)
    LEFT JOIN (SELECT id, count(*) AS stored FROM $stored_trims GROUP BY id) USING (id)
), pulls AS (
    SELECT dt_insert,
        (SELECT count(*) FROM trims WHERE dt_insert = p.dt_insert) AS source_rows,
        (SELECT coalesce(sum(coalesce(stored, (NOT is_first)::INT)), 0)::BIGINT
         FROM keys WHERE dt_insert = p.dt_insert) AS updated_rows,
        (SELECT count(*) FROM keys
         WHERE dt_insert = p.dt_insert AND is_first AND stored IS NULL) AS inserted_keys,
        (SELECT count(*) FROM trims WHERE dt_insert = p.dt_insert AND id IS NULL) AS inserted_null_keys
    FROM (SELECT DISTINCT dt_insert FROM vehicle_feed) p
)
SELECT *, ((SELECT count(*) FROM vehicle_store)
    + sum(inserted_keys + inserted_null_keys) OVER (ORDER BY dt_insert))::BIGINT AS table_rows
FROM pulls
