-- Every ordered pair of codes that one alias lists, each code with itself included.
SELECT DISTINCT a.codigo_fabricante AS code, b.codigo_fabricante AS neighbour
FROM code_aliases a JOIN code_aliases b USING (alias)
WHERE a.codigo_fabricante IS NOT NULL AND b.codigo_fabricante IS NOT NULL
