SELECT categoria, codigo_fabricante, min(codigo_fabricante) OVER same AS group_code,
    count(*) OVER same AS group_size, len(s.fitments) AS fitments
FROM $fitment_sets s WINDOW same AS (PARTITION BY categoria, s.fitments) QUALIFY group_size > 1
