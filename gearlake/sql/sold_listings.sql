-- The vehicle rows that name a make and a sold code.
SELECT * FROM vehicle_store SEMI JOIN $links USING (codigo_fabricante) WHERE marca IS NOT NULL
