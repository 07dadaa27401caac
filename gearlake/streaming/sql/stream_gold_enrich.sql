SELECT codigo, categoria, codigo_fabricante, marca, modelo, ano, max(dt_insert) AS last_listed
FROM vehicle_feed JOIN $links USING (codigo_fabricante) WHERE complemento IS NOT NULL GROUP BY ALL
