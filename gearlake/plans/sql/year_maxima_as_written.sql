SELECT max(ano) AS veiculo_ano, max(codes) AS qtd_produtos
FROM (SELECT ano, count(DISTINCT codigo_fabricante) AS codes FROM $sold_listings GROUP BY ALL)
