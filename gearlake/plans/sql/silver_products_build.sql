-- The load time is left out, since it differs from run to run.
WITH cells AS (
    SELECT (nome_sku, fabricante, codigo, composicao, categoria) AS product,
        slug || '=' || arg_min(valor_atributo, row_id) AS entry
    FROM $labelled ANTI JOIN $measure_rows USING (row_id)
    WHERE slug <> '' AND valor_atributo IS NOT NULL
    GROUP BY product, slug
)
SELECT p.*, coalesce(entries, []) AS other_attributes
FROM $measured_products p
LEFT JOIN (SELECT product, list(entry ORDER BY entry) AS entries FROM cells GROUP BY product)
    ON product IS NOT DISTINCT FROM (nome_sku, fabricante, codigo, composicao, categoria)
