SELECT codigo_fabricante,
    EXISTS (FROM code_aliases WHERE codigo_fabricante = v.codigo_fabricante AND alias IS NOT NULL)
        AS has_alias,
    count(DISTINCT (marca, modelo)) FILTER (marca || modelo IS NOT NULL) AS vehicles,
    max(dt_insert) AS last_listed
FROM vehicle_store v ANTI JOIN $links USING (codigo_fabricante)
WHERE codigo_fabricante IS NOT NULL GROUP BY codigo_fabricante
