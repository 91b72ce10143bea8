SELECT id, pro_sku, pt FROM product WHERE pro_sku IS NOT NULL AND pro_sku <> ''
