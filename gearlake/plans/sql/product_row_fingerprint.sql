SELECT row_id, sha256(
    nome_sku || fabricante || codigo || composicao || categoria || nome_atributo || valor_atributo
) AS id
FROM product_attributes
