SELECT product_id, composition_id, composition_num FROM product_composition
WHERE product_id IS NOT NULL AND (composition_id IS NULL OR composition_id <> product_id)
