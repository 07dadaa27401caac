SELECT id, ano, complemento, codigo_fabricante, marca, modelo,
    count(*) OVER (PARTITION BY id) AS combinations, count(*) AS row_count
FROM $stored_trims WHERE id IS NOT NULL
GROUP BY id, ano, complemento, codigo_fabricante, marca, modelo
QUALIFY combinations > 1
