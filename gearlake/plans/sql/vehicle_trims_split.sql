WITH lists AS (SELECT *, string_split(complemento, '|') AS trims FROM vehicle_feed)
SELECT sha256(ano || piece || codigo_fabricante || marca || modelo) AS id,
    ano, piece AS complemento, codigo_fabricante, fabricante, marca, modelo, dt_insert, position
FROM (
    SELECT *, unnest(coalesce(trims, [NULL])) AS piece, generate_subscripts(trims, 1)::INT AS position
    FROM lists
)
