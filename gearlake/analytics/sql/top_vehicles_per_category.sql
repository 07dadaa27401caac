SELECT categoria,
    (row_number() OVER (PARTITION BY categoria ORDER BY qtd_produtos DESC, marca, modelo))::INT AS rank,
    marca, modelo, qtd_produtos
FROM (
    SELECT categoria, marca, modelo, count(DISTINCT codigo_fabricante) AS qtd_produtos
    FROM $links JOIN $fits USING (codigo_fabricante) GROUP BY ALL
)
QUALIFY rank <= 5
