WITH editions(cutoff, sign) AS (
    VALUES (TIMESTAMPTZ '2024-06-01 00:00:00+00', -1), (TIMESTAMPTZ 'infinity', 1)
), p AS (
    SELECT DISTINCT sign, nome_sku, fabricante, codigo, composicao, categoria
    FROM product_attributes JOIN editions ON dt_insert < cutoff
), a AS (FROM code_aliases JOIN editions ON dt_insert < cutoff),
    v AS (FROM vehicle_store JOIN editions ON dt_insert < cutoff)
SELECT p.* EXCLUDE (sign), a.codigo_fabricante, marca, modelo, ano, complemento,
    sum(p.sign)::BIGINT AS delta
FROM p
LEFT JOIN a ON a.alias = p.codigo AND a.sign = p.sign
LEFT JOIN v ON v.codigo_fabricante = a.codigo_fabricante AND v.sign = p.sign
GROUP BY ALL HAVING delta <> 0
