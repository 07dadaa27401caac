-- Every seller and manufacturer code with its normal form.
SELECT text,
    nullif(ltrim(upper(regexp_replace(text, '[^A-Za-z0-9]', '', 'g')), '0'), '') AS normal
FROM (
    SELECT codigo AS text FROM product_attributes
    UNION SELECT unnest([alias, codigo_fabricante]) FROM code_aliases
    UNION SELECT codigo_fabricante FROM vehicle_store
)
