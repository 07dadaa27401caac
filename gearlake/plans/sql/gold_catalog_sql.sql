SELECT p.*, a.codigo_fabricante AS codigo_produto, v.ano, v.complemento, v.codigo_fabricante,
    v.fabricante AS veiculo_fabricante, v.marca, v.modelo
FROM $measured_products p
LEFT JOIN code_aliases a ON a.alias = p.codigo
LEFT JOIN vehicle_store v ON v.codigo_fabricante = a.codigo_fabricante
