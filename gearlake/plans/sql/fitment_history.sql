SELECT codigo_fabricante, marca, modelo, ano, complemento, maker AS fabricante,
    dt_insert AS valid_from,
    lead(dt_insert) OVER (
        PARTITION BY codigo_fabricante, marca, modelo, ano, complemento ORDER BY dt_insert
    ) AS valid_to
FROM $pull_listings
WHERE listed IS DISTINCT FROM was_listed OR maker IS DISTINCT FROM old_maker
QUALIFY listed
