SELECT dt_insert, codigo_fabricante, marca, modelo, ano, complemento,
    CASE WHEN NOT was_listed THEN 'added' WHEN NOT listed THEN 'removed' ELSE 'changed' END AS change,
    old_maker AS old_fabricante, maker AS new_fabricante
FROM $pull_listings
WHERE was_listed IS NOT NULL AND (listed <> was_listed OR maker IS DISTINCT FROM old_maker)
