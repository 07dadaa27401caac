WITH vehicles AS (
    SELECT marca, modelo, list_distinct(list(categoria)) AS covered
    FROM vehicle_store LEFT JOIN $links USING (codigo_fabricante)
    WHERE marca IS NOT NULL AND modelo IS NOT NULL GROUP BY ALL
)
SELECT marca, modelo, categoria, len(covered) AS covered_categories
FROM vehicles JOIN (SELECT DISTINCT categoria FROM product_attributes WHERE categoria IS NOT NULL)
    ON NOT list_contains(covered, categoria)
