WITH sales AS (
    SELECT product_id, count, create_date, pt, update_time,
           CASE
               WHEN regexp_full_match(create_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                   THEN CAST(try_strptime(create_date, '%Y-%m-%d') AS DATE)
               WHEN regexp_full_match(create_date, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
                   THEN CAST(try_strptime(create_date, '%Y-%m-%d %H:%M:%S') AS DATE)
           END AS sale_date
    FROM sales_statistic
)
SELECT s.product_id, s.count, s.create_date, s.pt, s.update_time,
       CASE
           WHEN s.sale_date IS NULL THEN 'bad_date'
           WHEN NOT EXISTS (SELECT 1 FROM product p WHERE p.id = s.product_id) THEN 'unknown_product'
           WHEN s.count IS NULL THEN 'null_count'
           WHEN s.count <= 0 THEN 'non_positive'
           WHEN s.sale_date >= DATE '2024-03-23' THEN 'not_before_as_of'
           WHEN NOT EXISTS (SELECT 1 FROM product p WHERE p.id = s.product_id AND p.pt = s.pt) THEN 'pt_mismatch'
       END AS reason
FROM sales s
WHERE reason IS NOT NULL
