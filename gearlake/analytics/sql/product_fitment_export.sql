WITH fitted AS (
    SELECT codigo, marca, modelo, list_sort(list_distinct(list(ano))) AS anos
    FROM $links JOIN vehicle_store USING (codigo_fabricante)
    WHERE marca || modelo IS NOT NULL GROUP BY ALL
), nested AS (
    SELECT codigo, list({'marca': marca, 'modelo': modelo, 'anos': anos} ORDER BY marca, modelo) AS fits
    FROM fitted GROUP BY codigo
), sellers AS (
    SELECT codigo, list_sort(list_distinct(list(codigo_fabricante))) AS codes
    FROM product_attributes LEFT JOIN code_aliases ON alias = codigo
    WHERE codigo IS NOT NULL GROUP BY codigo
)
SELECT codigo, codes, coalesce(fits, []) AS vehicles FROM sellers LEFT JOIN nested USING (codigo)
