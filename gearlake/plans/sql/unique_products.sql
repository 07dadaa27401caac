SELECT count(DISTINCT codigo_fabricante) AS qtd_produtos FROM $links
