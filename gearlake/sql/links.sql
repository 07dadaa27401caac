-- Products' seller codes, makers and categories with their manufacturer codes.
SELECT DISTINCT p.codigo, p.fabricante, p.categoria, a.codigo_fabricante
FROM product_attributes p JOIN code_aliases a ON a.alias = p.codigo
WHERE a.codigo_fabricante IS NOT NULL
