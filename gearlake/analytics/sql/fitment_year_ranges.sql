WITH years AS (
    SELECT codigo_fabricante, marca, modelo, complemento, list_sort(list(DISTINCT ano)) AS anos
    FROM vehicle_store WHERE codigo_fabricante || marca || modelo || ano IS NOT NULL GROUP BY ALL
)
SELECT * EXCLUDE (anos),
    unnest([y FOR y IN anos IF NOT list_contains(anos, y::BIGINT - 1)]) AS ano_from,
    unnest([y FOR y IN anos IF NOT list_contains(anos, y::BIGINT + 1)]) AS ano_to
FROM years
