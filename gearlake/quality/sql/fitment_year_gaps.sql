WITH years AS (
    SELECT DISTINCT codigo_fabricante, marca, modelo, ano
    FROM vehicle_store WHERE ano BETWEEN 1900 AND 2100
)
SELECT codigo_fabricante, marca, modelo, listed.ano + 1 AS ano_from, min(later.ano) - 1 AS ano_to
FROM years listed JOIN years later USING (codigo_fabricante, marca, modelo)
WHERE later.ano > listed.ano
GROUP BY codigo_fabricante, marca, modelo, listed.ano HAVING min(later.ano) > listed.ano + 1
