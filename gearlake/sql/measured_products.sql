-- One row per product, with its six measures.
SELECT nome_sku, fabricante, codigo, composicao, categoria,
    max(value) FILTER (measure = 'altura_cm') AS altura_cm,
    max(value) FILTER (measure = 'comprimento_cm') AS comprimento_cm,
    max(value) FILTER (measure = 'largura_cm') AS largura_cm,
    max(value) FILTER (measure = 'numero_de_espirais') AS numero_de_espirais,
    max(value) FILTER (measure = 'peso_bruto_kg') AS peso_bruto_kg,
    max(value) FILTER (measure = 'peso_liquido_kg') AS peso_liquido_kg
FROM (FROM $products UNION ALL BY NAME FROM $measure_values)
GROUP BY ALL
