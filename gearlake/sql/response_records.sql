-- The vehicle records in the service's responses.
WITH named AS (
    SELECT *, regexp_replace(lower(strip_accents(field)), '[^a-z0-9]+', '-', 'g') AS slug,
        if(kind IN ('VARCHAR', 'BIGINT', 'UBIGINT'), text, NULL) AS value
    FROM $response_fields
)
SELECT response_id, position::INT AS position,
    max(value) FILTER (slug = 'codigo-fabricante') AS codigo_fabricante,
    max(value) FILTER (slug = 'fabricante') AS fabricante,
    max(value) FILTER (slug = 'marca') AS marca,
    max(value) FILTER (slug = 'modelo') AS modelo,
    (max(value) FILTER (slug = 'ano' AND regexp_full_match(value, '[0-9]{1,9}')))::INT AS ano,
    max(value) FILTER (slug = 'complemento') AS complemento,
    fetched_at
FROM named GROUP BY ALL
