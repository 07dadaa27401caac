-- Every ordered pair of vehicles that share a code.
WITH sized AS (SELECT *, count(*) OVER (PARTITION BY marca, modelo) AS codes FROM $fits)
SELECT a.marca, a.modelo, b.marca AS other_marca, b.modelo AS other_modelo,
    count(*) AS shared_codes, count(*) / (max(a.codes + b.codes) - count(*)) AS similarity
FROM sized a JOIN sized b USING (codigo_fabricante)
WHERE a.marca <> b.marca OR a.modelo <> b.modelo
GROUP BY ALL
