SELECT * FROM $measured_products
