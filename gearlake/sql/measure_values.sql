-- One row per product and measure whose first value is a number.
SELECT nome_sku, fabricante, codigo, composicao, categoria, measure, value
FROM $measure_rows
WHERE valor_atributo IS NOT NULL
QUALIFY value IS NOT NULL AND row_id = min(row_id) OVER (
    PARTITION BY nome_sku, fabricante, codigo, composicao, categoria, measure)
