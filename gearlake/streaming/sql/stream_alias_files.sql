SELECT codigo_fabricante, alias, min(landed_at) AS first_landed_at
FROM $alias_lines WHERE codigo_fabricante IS NOT NULL AND alias IS NOT NULL GROUP BY ALL
