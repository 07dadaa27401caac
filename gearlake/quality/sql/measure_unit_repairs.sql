WITH units(label_unit, unit, size) AS (
    VALUES ('cm', 'mm', 10::DOUBLE), ('cm', 'cm', 1), ('cm', 'm', 0.01),
        ('kg', 'g', 1000), ('kg', 'kg', 1)
), readings AS (
    FROM $measure_rows JOIN units ON ends_with(measure, label_unit)
)
SELECT row_id, codigo, measure, valor_atributo, unit, 'written' AS evidence,
    (try_cast(regexp_extract(pointed, '[0-9.]+') AS FLOAT) / size)::FLOAT AS value
FROM readings WHERE regexp_full_match(lower(pointed), '[0-9]+([.][0-9]+)? *' || unit)
UNION ALL
SELECT row_id, codigo, r.measure, valor_atributo, unit, 'implied', (value / size)::FLOAT
FROM readings r
JOIN $positive_medians m ON m.categoria IS NOT DISTINCT FROM r.categoria AND m.measure = r.measure
WHERE unit IN ('mm', 'g') AND value > 8 * median::DOUBLE
    AND (value / size)::FLOAT BETWEEN median::DOUBLE / 8 AND 8 * median::DOUBLE
