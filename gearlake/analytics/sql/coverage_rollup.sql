SELECT CASE grouping(marca, modelo, ano)
        WHEN 0 THEN 'ano' WHEN 1 THEN 'modelo' WHEN 3 THEN 'marca' ELSE 'all' END AS level,
    marca, modelo, ano, count(DISTINCT codigo_fabricante) AS codes, count(DISTINCT codigo) AS seller_codes
FROM $links JOIN vehicle_store USING (codigo_fabricante)
WHERE marca IS NOT NULL GROUP BY ROLLUP (marca, modelo, ano)
