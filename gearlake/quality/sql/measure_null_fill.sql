WITH usual AS (
    SELECT categoria, map(list(measure), list(median)) AS medians FROM $positive_medians GROUP BY ALL
)
SELECT nome_sku, fabricante, codigo, composicao, p.categoria,
    coalesce(p.altura_cm, medians['altura_cm']) AS altura_cm,
    coalesce(p.comprimento_cm, medians['comprimento_cm']) AS comprimento_cm,
    coalesce(p.largura_cm, medians['largura_cm']) AS largura_cm,
    coalesce(p.peso_bruto_kg, medians['peso_bruto_kg']) AS peso_bruto_kg,
    coalesce(p.peso_liquido_kg, medians['peso_liquido_kg']) AS peso_liquido_kg,
    [name FOR name IN [
        if(p.altura_cm IS NULL, 'altura_cm', ''),
        if(p.comprimento_cm IS NULL, 'comprimento_cm', ''),
        if(p.largura_cm IS NULL, 'largura_cm', ''),
        if(p.peso_bruto_kg IS NULL, 'peso_bruto_kg', ''),
        if(p.peso_liquido_kg IS NULL, 'peso_liquido_kg', '')
    ] IF medians[name] IS NOT NULL] AS filled
FROM $measured_products p LEFT JOIN usual u ON u.categoria IS NOT DISTINCT FROM p.categoria
