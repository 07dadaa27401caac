-- Every product with its manufacturer codes and vehicles.
SELECT p.nome_sku AS produto_nome_sku, p.fabricante AS produto_fabricante,
    p.codigo AS produto_codigo_alias, p.composicao AS produto_composicao,
    p.categoria AS produto_categoria, p.altura_cm AS produto_altura_cm,
    p.comprimento_cm AS produto_comprimento_cm, p.largura_cm AS produto_largura_cm,
    p.numero_de_espirais AS produto_numero_de_espirais, p.peso_bruto_kg AS produto_peso_bruto_kg,
    p.peso_liquido_kg AS produto_peso_liquido_kg,
    a.codigo_fabricante AS produto_codigo_original_fabricante,
    v.id AS veiculo_id, v.ano AS veiculo_ano, v.complemento AS veiculo_complemento,
    v.fabricante AS veiculo_fabricante, v.marca AS veiculo_marca, v.modelo AS veiculo_modelo,
    v.dt_insert AS veiculo_dt_insert
FROM $measured_products p
LEFT JOIN code_aliases a ON a.alias = p.codigo
LEFT JOIN $stored_trims v ON v.codigo_fabricante = a.codigo_fabricante
