SELECT dt_insert, column_name, count(*) AS row_count, count(*) - count(value) AS null_count,
    count(*) FILTER (trim(value, ' ') = '') AS blank_count,
    count(*) FILTER (trim(value, ' ') <> '' AND (value LIKE ' %' OR value LIKE '% ')) AS padded_count,
    count(DISTINCT value) AS distinct_count, max(length(value))::INT AS max_length
FROM (SELECT * REPLACE (ano::VARCHAR AS ano) FROM vehicle_feed)
UNPIVOT INCLUDE NULLS (
    value FOR column_name IN (codigo_fabricante, fabricante, marca, modelo, ano, complemento))
GROUP BY ALL
