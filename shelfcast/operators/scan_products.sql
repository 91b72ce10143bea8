SELECT id, pro_sku, pt FROM product
