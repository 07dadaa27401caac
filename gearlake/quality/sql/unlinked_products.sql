SELECT nome_sku, fabricante, codigo, composicao, categoria,
    CASE WHEN codigo IS NULL THEN 'no_codigo' WHEN count(alias) = 0 THEN 'no_alias'
         WHEN count(codigo_fabricante) = 0 THEN 'no_code' ELSE 'no_vehicle' END AS reason
FROM $products
LEFT JOIN code_aliases ON alias = codigo
LEFT JOIN (SELECT DISTINCT codigo_fabricante AS fitted FROM vehicle_store) ON fitted = codigo_fabricante
GROUP BY nome_sku, fabricante, codigo, composicao, categoria HAVING count(fitted) = 0
