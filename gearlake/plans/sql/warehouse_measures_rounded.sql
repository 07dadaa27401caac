SELECT produto_codigo_alias, produto_codigo_original_fabricante,
    round(produto_peso_bruto_kg::DOUBLE, 1)::FLOAT AS produto_peso_bruto_kg,
    round(produto_peso_liquido_kg::DOUBLE, 1)::FLOAT AS produto_peso_liquido_kg,
    round(produto_numero_de_espirais::DOUBLE, 1)::FLOAT AS produto_numero_de_espirais
FROM $gold
