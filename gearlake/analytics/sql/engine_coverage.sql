WITH trims AS (
    SELECT *, string_split(translate(lower(complemento), 'áéí,', 'aei.'), ' ') AS words
    FROM $sold_listings
)
SELECT marca, modelo,
    replace([w FOR w IN words IF w SIMILAR TO '[0-9][.][0-9]'][1], '.', '')::INT * 100
        AS displacement_cc,
    rtrim([w FOR w IN words IF w SIMILAR TO '[0-9]{1,2}v'][1], 'v')::INT AS valves,
    [w FOR w IN words IF w IN (
        'alcool', 'diesel', 'eletrico', 'etanol', 'flex', 'gasolina', 'gnv', 'hibrido')][1] AS fuel,
    count(DISTINCT codigo_fabricante) AS qtd_produtos
FROM trims GROUP BY marca, modelo, displacement_cc, valves, fuel
