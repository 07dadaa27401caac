SELECT codigo, arg_min(nome_sku, row_id) AS nome_sku, arg_min(fabricante, row_id) AS fabricante,
    arg_min(composicao, row_id) AS composicao, arg_min(categoria, row_id) AS categoria,
    count(DISTINCT (nome_sku, fabricante, composicao, categoria)) AS variants, count(*) AS source_rows
FROM product_attributes WHERE codigo IS NOT NULL GROUP BY codigo
