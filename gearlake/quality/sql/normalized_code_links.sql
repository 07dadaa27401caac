WITH spellings AS (
    SELECT text, unnest([true, false]) AS exact, unnest([text, normal]) AS code FROM $normal_codes
), sellers AS (
    SELECT DISTINCT codigo, exact, code AS seller FROM product_attributes JOIN spellings ON text = codigo
), pairs AS (
    SELECT s.exact, s.code AS seller, c.code
    FROM code_aliases
    JOIN spellings s ON s.text = alias
    JOIN spellings c ON c.text = codigo_fabricante AND c.exact = s.exact
), fitted AS (
    SELECT exact, code, (marca, modelo) AS vehicle FROM $fits JOIN spellings ON text = codigo_fabricante
)
SELECT codigo,
    count(DISTINCT code) FILTER (exact) AS exact_codes,
    count(DISTINCT vehicle) FILTER (exact) AS exact_vehicles,
    count(DISTINCT code) FILTER (NOT exact) AS normal_codes,
    count(DISTINCT vehicle) FILTER (NOT exact) AS normal_vehicles
FROM sellers LEFT JOIN pairs USING (exact, seller) LEFT JOIN fitted USING (exact, code)
GROUP BY codigo
