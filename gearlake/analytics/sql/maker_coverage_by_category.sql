WITH reach AS (
    SELECT *, count(*) OVER (PARTITION BY categoria, marca, modelo) AS makers,
        count(DISTINCT (marca, modelo)) OVER (PARTITION BY categoria) AS reached
    FROM (
        SELECT DISTINCT categoria, fabricante, marca, modelo
        FROM $links JOIN $fits USING (codigo_fabricante) WHERE fabricante IS NOT NULL
    )
)
SELECT categoria, fabricante, count(*) AS vehicles, count(*) FILTER (makers = 1) AS sole_vehicles,
    count(*) / max(reached) AS share
FROM reach GROUP BY ALL
