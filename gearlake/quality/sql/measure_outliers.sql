SELECT v.*, median,
    CASE WHEN value <= 0 THEN 'not_positive'
         WHEN value > 8 * median::DOUBLE THEN 'too_high'
         WHEN value < median::DOUBLE / 8 THEN 'too_low'
         WHEN v.measure = 'peso_liquido_kg' AND value > max(value)
             FILTER (v.measure = 'peso_bruto_kg' AND value > 0)
             OVER (PARTITION BY nome_sku, fabricante, codigo, composicao, v.categoria)
         THEN 'above_gross' END AS reason
FROM $measure_values v
LEFT JOIN $positive_medians m ON m.categoria IS NOT DISTINCT FROM v.categoria AND m.measure = v.measure
QUALIFY reason IS NOT NULL
