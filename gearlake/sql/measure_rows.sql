-- The attribute rows of the six measures, with their number if they hold one.
SELECT *, replace(slug, '-', '_') AS measure,
    CASE WHEN regexp_full_match(pointed, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?')
        AND isfinite(try_cast(pointed AS FLOAT)) THEN try_cast(pointed AS FLOAT) END AS value
FROM (SELECT *, replace(trim(valor_atributo, ' '), ',', '.') AS pointed FROM $labelled)
WHERE slug IN ('altura-cm', 'comprimento-cm', 'largura-cm', 'numero-de-espirais',
               'peso-bruto-kg', 'peso-liquido-kg')
