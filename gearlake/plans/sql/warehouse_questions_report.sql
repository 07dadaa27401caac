WITH gold AS (
    SELECT produto_categoria AS categoria, produto_codigo_original_fabricante AS code,
        veiculo_marca AS marca, veiculo_modelo AS modelo, veiculo_ano AS ano
    FROM $gold
)
SELECT 1 AS question, NULL AS subject, NULL AS detail, count(DISTINCT code) AS amount FROM gold
UNION ALL SELECT 2, categoria, NULL, count(DISTINCT code) FROM gold GROUP BY categoria
UNION ALL SELECT 3, code, NULL, count(DISTINCT (marca, modelo)) FILTER (marca || modelo IS NOT NULL)
FROM gold WHERE code IS NOT NULL GROUP BY code
UNION ALL (
    SELECT 4, marca, modelo, count(DISTINCT code) AS amount FROM gold WHERE marca IS NOT NULL
    GROUP BY marca, modelo ORDER BY amount DESC, marca, modelo NULLS LAST LIMIT 1
)
UNION ALL (
    SELECT 5, ano::VARCHAR, NULL, count(DISTINCT code) AS amount FROM gold WHERE marca IS NOT NULL
    GROUP BY ano ORDER BY amount DESC, ano NULLS LAST LIMIT 1
)
