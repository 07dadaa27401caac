WITH source AS (
    FROM (FROM $pull_winners UNION ALL FROM $feed_trims WHERE id IS NULL)
    WHERE dt_insert = (SELECT max(dt_insert) FROM vehicle_feed)
), target AS (FROM $stored_trims)
SELECT 'updated' AS action, source.* FROM source JOIN target USING (id)
UNION ALL SELECT 'deleted', * FROM target ANTI JOIN source USING (id)
UNION ALL SELECT 'inserted', * FROM source ANTI JOIN target USING (id)
