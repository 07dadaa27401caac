WITH source AS (FROM $pull_winners QUALIFY dt_insert = max(dt_insert) OVER (PARTITION BY id)),
    target AS (FROM $stored_trims)
SELECT source.* FROM source LEFT JOIN target USING (id)
UNION ALL SELECT * FROM target ANTI JOIN source USING (id)
UNION ALL SELECT * FROM $feed_trims WHERE id IS NULL
