SELECT DISTINCT nome_sku, fabricante, codigo, composicao, categoria FROM product_attributes
