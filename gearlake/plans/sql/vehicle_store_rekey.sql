SELECT sha256(array_to_string([
        coalesce(length(text) || ':' || text, '-')
        FOR text IN [ano::VARCHAR, complemento, codigo_fabricante, marca, modelo]], '')) AS safe_id,
    ano, complemento, codigo_fabricante, fabricante, marca, modelo, dt_insert,
    count(*) OVER fitment AS copies
FROM vehicle_store
WINDOW fitment AS (PARTITION BY ano, complemento, codigo_fabricante, marca, modelo)
QUALIFY row_number() OVER (fitment ORDER BY dt_insert DESC, fabricante DESC NULLS LAST) = 1
