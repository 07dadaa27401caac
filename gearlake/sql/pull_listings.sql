-- Every fitment in every pull, whether it is listed there or not, with its maker.
WITH makers AS (
    SELECT {'c': codigo_fabricante, 'a': marca, 'o': modelo, 'y': ano, 't': complemento} AS f,
        dt_insert, max(fabricante) AS maker
    FROM $feed_trims GROUP BY ALL
)
SELECT f.c AS codigo_fabricante, f.a AS marca, f.o AS modelo, f.y AS ano, f.t AS complemento,
    dt_insert, maker, present IS NOT NULL AS listed,
    lag(present IS NOT NULL) OVER by_time AS was_listed, lag(maker) OVER by_time AS old_maker
FROM (SELECT * FROM (SELECT DISTINCT f FROM makers), (SELECT DISTINCT dt_insert FROM vehicle_feed))
LEFT JOIN (SELECT *, true AS present FROM makers) USING (f, dt_insert)
WINDOW by_time AS (PARTITION BY f ORDER BY dt_insert)
