SELECT codigo, codigo_fabricante, greatest(min(p.dt_insert), min(a.dt_insert)) AS linked_at
FROM product_attributes p JOIN code_aliases a ON alias = codigo
WHERE codigo_fabricante IS NOT NULL GROUP BY ALL
