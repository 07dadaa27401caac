SELECT nome_sku, fabricante, codigo, composicao, categoria, slug,
    count(DISTINCT valor_atributo) AS distinct_values,
    arg_min(valor_atributo, row_id) AS kept_value, arg_max(valor_atributo, row_id) AS latest_value
FROM $labelled WHERE slug <> '' AND valor_atributo IS NOT NULL
GROUP BY ALL HAVING distinct_values > 1
