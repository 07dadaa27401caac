SELECT nome_atributo, slug, 'produto-' || nullif(slug, '') AS gold_name,
    replace(gold_name, '-', '_') AS warehouse_name,
    CASE WHEN slug = '' THEN 'empty'
         WHEN slug IN ('nome-sku', 'fabricante', 'codigo', 'composicao', 'categoria', 'dt-insert')
         THEN 'reserved'
         WHEN count(*) OVER (PARTITION BY slug) > 1 THEN 'collision'
         ELSE 'ok' END AS status,
    count(*) AS row_count
FROM $labelled WHERE nome_atributo IS NOT NULL GROUP BY nome_atributo, slug
