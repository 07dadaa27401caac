WITH RECURSIVE linked AS MATERIALIZED (
    FROM $vehicle_pairs WHERE shared_codes >= 2 AND similarity >= 0.25
), reach(marca, modelo, origin) AS (
    SELECT marca, modelo, [marca, modelo] FROM $fits
    UNION SELECT other_marca, other_modelo, origin FROM reach JOIN linked USING (marca, modelo)
)
SELECT marca, modelo, min(origin)[1] AS group_marca, min(origin)[2] AS group_modelo,
    count(*) OVER (PARTITION BY min(origin)) AS group_size
FROM reach GROUP BY marca, modelo
