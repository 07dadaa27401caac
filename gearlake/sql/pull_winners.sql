-- The row that stands for each id in each pull.
SELECT * FROM $feed_trims WHERE id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY id, dt_insert
    ORDER BY fabricante DESC NULLS LAST, ano DESC, complemento DESC, codigo_fabricante DESC, marca DESC
) = 1
