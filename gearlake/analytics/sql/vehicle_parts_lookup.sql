SELECT marca, modelo, ano, categoria, codigo,
    list_sort(list_distinct(list(nullif(trim(complemento, ' '), '')))) AS trims
FROM $links JOIN vehicle_store USING (codigo_fabricante)
WHERE marca || modelo || ano IS NOT NULL GROUP BY ALL
