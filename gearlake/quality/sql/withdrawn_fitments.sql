WITH listings AS (
    SELECT codigo_fabricante, marca, modelo, ano, max(dt_insert) AS last_listed
    FROM (FROM vehicle_store UNION ALL BY NAME FROM vehicle_feed) GROUP BY ALL
), newest_pull AS (
    FROM vehicle_feed WHERE dt_insert = (SELECT max(dt_insert) FROM vehicle_feed)
)
SELECT DISTINCT codigo, codigo_fabricante, marca, modelo, ano, last_listed
FROM $links JOIN listings USING (codigo_fabricante)
SEMI JOIN vehicle_store USING (codigo_fabricante, marca, modelo, ano)
ANTI JOIN newest_pull USING (codigo_fabricante, marca, modelo, ano)
WHERE EXISTS (FROM newest_pull)
