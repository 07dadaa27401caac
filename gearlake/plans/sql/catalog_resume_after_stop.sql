WITH source AS (FROM $pull_winners QUALIFY dt_insert = max(dt_insert) OVER (PARTITION BY id)),
merged AS (
    SELECT coalesce(s.codigo_fabricante, t.codigo_fabricante) AS codigo_fabricante
    FROM $stored_trims t FULL JOIN source s USING (id)
    UNION ALL SELECT codigo_fabricante FROM $feed_trims WHERE id IS NULL
)
SELECT 'silver_alias' AS table_name, count(*) AS row_count FROM code_aliases
UNION ALL SELECT 'silver_products', count(*) FROM $products
UNION ALL SELECT 'silver_vehicles', count(*) FROM merged
UNION ALL SELECT unnest(['gold', 'warehouse']), count(*)
FROM $products LEFT JOIN code_aliases ON alias = codigo LEFT JOIN merged USING (codigo_fabricante)
