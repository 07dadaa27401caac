-- Every label, name, make and model in lower-case ASCII. Exact for Portuguese text.
SELECT text, lower(regexp_replace(
    strip_accents(translate(text, chr(160) || 'ªº²³', ' ao23')), '[^[:ascii:]]', '', 'g')) AS folded
FROM (
    SELECT unnest([nome_atributo, nome_sku]) AS text FROM product_attributes
    UNION SELECT unnest([marca, modelo]) FROM vehicle_store
)
