SELECT codigo_fabricante, marca, modelo, ano FROM vehicle_feed
WHERE codigo_fabricante || marca || modelo || ano IS NOT NULL
EXCEPT SELECT codigo_fabricante, marca, modelo, ano FROM vehicle_store
