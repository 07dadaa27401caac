SELECT ano AS veiculo_ano, count(DISTINCT codigo_fabricante) AS qtd_produtos
FROM $sold_listings GROUP BY ALL ORDER BY qtd_produtos DESC, ano NULLS LAST LIMIT 1
