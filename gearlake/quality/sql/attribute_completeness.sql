SELECT a.categoria, slug, count(DISTINCT (nome_sku, fabricante, codigo, composicao)) AS products_with,
    products_total, products_with / products_total AS share
FROM $labelled a
JOIN (SELECT categoria, count(*) AS products_total FROM $products GROUP BY ALL) t
    ON t.categoria IS NOT DISTINCT FROM a.categoria
WHERE slug <> '' AND trim(valor_atributo, ' ') <> ''
GROUP BY a.categoria, slug, products_total
