SELECT DISTINCT CAST(id AS VARCHAR) AS product_id, CAST(id AS VARCHAR) AS node_id, CAST(1.0 AS DOUBLE) AS quantity, 0 AS depth
FROM product
