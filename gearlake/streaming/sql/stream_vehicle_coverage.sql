SELECT marca, modelo, count(DISTINCT codigo_fabricante) AS qtd_produtos,
    max(received_at) AS last_received
FROM vehicle_feed SEMI JOIN $links USING (codigo_fabricante)
WHERE marca IS NOT NULL AND complemento IS NOT NULL GROUP BY ALL
