WITH makers AS (
    SELECT codigo_fabricante, fabricante AS maker, count(*) AS listed
    FROM vehicle_store WHERE fabricante IS NOT NULL GROUP BY ALL
)
SELECT codigo, fabricante, codigo_fabricante,
    first(maker ORDER BY listed DESC, maker) AS listed_fabricante
FROM $links JOIN makers USING (codigo_fabricante)
GROUP BY ALL HAVING bool_and(maker <> fabricante)
