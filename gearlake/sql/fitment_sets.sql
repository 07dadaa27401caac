-- Each category's codes with their sorted makes, models and years.
SELECT categoria, codigo_fabricante, list_sort(list(DISTINCT (marca, modelo, ano))) AS fitments
FROM $links JOIN vehicle_store USING (codigo_fabricante)
WHERE categoria IS NOT NULL AND marca IS NOT NULL AND modelo IS NOT NULL AND ano IS NOT NULL
GROUP BY ALL
