-- Attribute rows with the slug of their label.
SELECT a.*, trim(regexp_replace(
    regexp_replace(f.folded, '([0-9]),([0-9])', '\1\2', 'g'), '[^a-z0-9]+', '-', 'g'), '-') AS slug
FROM product_attributes a LEFT JOIN $folded f ON f.text = a.nome_atributo
