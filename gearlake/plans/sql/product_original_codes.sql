SELECT nome_sku AS produto_nome_sku, fabricante AS produto_fabricante,
    codigo AS produto_codigo_alias, composicao AS produto_composicao,
    categoria AS produto_categoria, codigo_fabricante AS produto_codigo_original_fabricante
FROM $products LEFT JOIN code_aliases ON alias = codigo
