SELECT codigo_fabricante AS produto_codigo_original_fabricante, count(marca) AS qtd_veiculos
FROM (SELECT DISTINCT codigo_fabricante FROM $links) LEFT JOIN $fits USING (codigo_fabricante)
GROUP BY ALL ORDER BY qtd_veiculos DESC
