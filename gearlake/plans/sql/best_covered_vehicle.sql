SELECT marca, modelo, count(DISTINCT codigo_fabricante) AS qtd_produtos
FROM $sold_listings GROUP BY ALL ORDER BY qtd_produtos DESC, marca, modelo NULLS LAST LIMIT 1
