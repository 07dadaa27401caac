SELECT * EXCLUDE (received_at), [name FOR name IN [
    if(ano BETWEEN 1900 AND 2100, NULL, 'ano'),
    if(trim(codigo_fabricante, ' ') <> '', NULL, 'codigo_fabricante'),
    if(trim(complemento, ' ') <> '', NULL, 'complemento'),
    if(trim(marca, ' ') <> '', NULL, 'marca'),
    if(trim(modelo, ' ') <> '', NULL, 'modelo')
] IF name IS NOT NULL] AS failed_columns
FROM vehicle_feed WHERE len(failed_columns) > 0
