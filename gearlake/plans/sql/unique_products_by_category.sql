SELECT categoria AS produto_categoria, count(DISTINCT codigo_fabricante) AS qtd_produto
FROM product_attributes LEFT JOIN code_aliases ON alias = codigo
GROUP BY categoria
