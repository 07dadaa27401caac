SELECT dt_insert, marca, count(DISTINCT codigo_fabricante) AS codes,
    codes - lag(codes) OVER (PARTITION BY marca ORDER BY dt_insert) AS change
FROM (
    SELECT * FROM (SELECT DISTINCT dt_insert FROM vehicle_feed),
        (SELECT DISTINCT marca FROM vehicle_feed WHERE marca IS NOT NULL)
)
LEFT JOIN (FROM vehicle_feed SEMI JOIN $links USING (codigo_fabricante)) USING (dt_insert, marca)
GROUP BY dt_insert, marca
