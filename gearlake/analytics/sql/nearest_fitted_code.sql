-- A breadth-first search from all fitted codes at once.
WITH RECURSIVE adjacent AS MATERIALIZED (FROM $adjacent_codes),
reach(code, hops, fitted) USING KEY (code) AS (
    SELECT DISTINCT codigo_fabricante, 0, codigo_fabricante FROM vehicle_store
    UNION ALL
    SELECT neighbour, min(hops) + 1, min(fitted)
    FROM reach JOIN adjacent USING (code) ANTI JOIN recurring.reach seen ON seen.code = neighbour
    GROUP BY neighbour
)
SELECT codigo, first(fitted ORDER BY hops NULLS LAST, fitted) AS codigo_fabricante, min(hops) AS hops
FROM $products p
LEFT JOIN code_aliases a ON a.alias = p.codigo
LEFT JOIN reach ON reach.code = a.codigo_fabricante
WHERE codigo IS NOT NULL GROUP BY codigo
