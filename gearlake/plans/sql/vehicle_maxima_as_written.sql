SELECT max(marca) AS marca, max(modelo) AS modelo, max(codes) AS qtd_produtos
FROM (SELECT marca, modelo, count(DISTINCT codigo_fabricante) AS codes FROM $sold_listings GROUP BY ALL)
