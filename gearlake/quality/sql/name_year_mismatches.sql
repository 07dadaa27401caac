WITH names AS (
    SELECT codigo, nome_sku, nullif(regexp_extract(nome_sku,
        '(^|[^0-9])((19|20)[0-9]{2}( *[-/] *| +[aA] +)(19|20)[0-9]{2})([^0-9]|\z)', 2), '') AS span
    FROM $products
)
SELECT codigo, nome_sku, left(span, 4)::INT AS named_from, right(span, 4)::INT AS named_to,
    min(ano) AS listed_from, max(ano) AS listed_to
FROM names JOIN code_aliases ON alias = codigo JOIN vehicle_store USING (codigo_fabricante)
WHERE ano BETWEEN 1900 AND 2100
GROUP BY codigo, nome_sku, span HAVING named_from < listed_from OR named_to > listed_to
