-- Every spelling of a make and model, with the commonest spelling of the same words.
WITH slugs AS (SELECT text, regexp_extract_all(folded, '[a-z0-9]+') AS slug FROM $folded),
counted AS (
    SELECT marca, modelo, a.slug AS make, o.slug AS model, count(*) AS row_count,
        sum(count(*)) OVER (PARTITION BY marca) AS make_rows,
        sum(count(*)) OVER (PARTITION BY a.slug, modelo) AS model_rows
    FROM vehicle_store JOIN slugs a ON a.text = marca JOIN slugs o ON o.text = modelo
    GROUP BY marca, modelo, a.slug, o.slug
)
SELECT marca, modelo,
    first(marca) OVER (PARTITION BY make ORDER BY make_rows DESC, marca) AS standard_marca,
    first(modelo) OVER (PARTITION BY make, model ORDER BY model_rows DESC, modelo) AS standard_modelo,
    row_count
FROM counted
