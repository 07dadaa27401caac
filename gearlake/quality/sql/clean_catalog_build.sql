WITH codes AS $normal_codes, products AS (
    SELECT arg_min(nome_sku, row_id) AS produto_nome_sku,
        arg_min(fabricante, row_id) AS produto_fabricante, codigo AS produto_codigo_alias,
        arg_min(composicao, row_id) AS produto_composicao,
        arg_min(categoria, row_id) AS produto_categoria
    FROM product_attributes WHERE codigo IS NOT NULL GROUP BY codigo
), pairs AS (
    SELECT DISTINCT s.normal AS seller, c.normal AS code
    FROM code_aliases JOIN codes s ON s.text = alias JOIN codes c ON c.text = codigo_fabricante
    WHERE c.normal IS NOT NULL
), vehicles AS (
    SELECT DISTINCT normal AS code, trim(standard_marca, ' ') AS veiculo_marca,
        trim(standard_modelo, ' ') AS veiculo_modelo, ano AS veiculo_ano,
        nullif(trim(complemento, ' '), '') AS veiculo_complemento
    FROM vehicle_store
    JOIN $standard_names USING (marca, modelo)
    JOIN codes ON text = codigo_fabricante
    WHERE trim(marca, ' ') <> '' AND trim(modelo, ' ') <> '' AND ano BETWEEN 1900 AND 2100
)
SELECT p.*, a.code AS produto_codigo_original_fabricante, v.* EXCLUDE (code)
FROM products p JOIN codes ON text = produto_codigo_alias
LEFT JOIN pairs a ON a.seller = normal
LEFT JOIN vehicles v ON v.code = a.code
