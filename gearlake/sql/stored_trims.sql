-- The silver vehicle table with its id.
SELECT sha256(ano || complemento || codigo_fabricante || marca || modelo) AS id,
    ano, complemento, codigo_fabricante, fabricante, marca, modelo, dt_insert
FROM vehicle_store
