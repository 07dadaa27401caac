-- The feed with one row per trim, and its id.
SELECT sha256(ano || complemento || codigo_fabricante || marca || modelo) AS id,
    ano, complemento, codigo_fabricante, fabricante, marca, modelo, dt_insert
FROM (SELECT * REPLACE (unnest(string_split(complemento, '|')) AS complemento) FROM vehicle_feed)
