SELECT a.codigo_fabricante, count(*) AS links,
    (SELECT count(*) FROM vehicle_store WHERE codigo_fabricante = a.codigo_fabricante) AS vehicle_rows,
    links * greatest(any_value(stored), 1) AS gold_rows
FROM $products
LEFT JOIN code_aliases a ON alias = codigo
LEFT JOIN (SELECT codigo_fabricante, count(*) AS stored FROM vehicle_store GROUP BY ALL)
    USING (codigo_fabricante)
GROUP BY a.codigo_fabricante
