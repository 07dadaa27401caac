-- Each code with each make and model that it fits.
SELECT DISTINCT codigo_fabricante, marca, modelo FROM vehicle_store
WHERE codigo_fabricante IS NOT NULL AND marca IS NOT NULL AND modelo IS NOT NULL
