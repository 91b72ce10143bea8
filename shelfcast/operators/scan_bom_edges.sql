SELECT product_id, composition_id, composition_num FROM product_composition
