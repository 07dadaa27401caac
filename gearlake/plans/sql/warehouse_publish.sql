SELECT produto_nome_sku, produto_fabricante, produto_codigo_alias, produto_composicao,
    produto_categoria, produto_codigo_original_fabricante,
    veiculo_marca, veiculo_modelo, veiculo_ano, veiculo_complemento
FROM $gold
