WITH sales AS (
    SELECT product_id, count, create_date, pt, update_time,
           CASE
               WHEN regexp_full_match(create_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                   THEN CAST(try_strptime(create_date, '%Y-%m-%d') AS DATE)
               WHEN regexp_full_match(create_date, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
                   THEN CAST(try_strptime(create_date, '%Y-%m-%d %H:%M:%S') AS DATE)
           END AS sale_date
    FROM sales_statistic
),
valid AS (
    SELECT id, pro_sku, pt FROM product WHERE pro_sku IS NOT NULL AND pro_sku <> ''
),
activity AS (
    SELECT product_id,
           count(*) AS active_rows,
           sum(CASE WHEN sale_date >= DATE '2024-03-23' - INTERVAL 14 DAY THEN count END) AS sales_14d
    FROM sales
    WHERE count > 0 AND sale_date >= DATE '2024-03-23' - INTERVAL 30 DAY AND sale_date < DATE '2024-03-23'
    GROUP BY product_id
),
routed AS (
    SELECT v.id, v.pro_sku, v.pt,
           CAST(coalesce(a.active_rows, 0) AS BIGINT) AS active_rows,
           coalesce(a.sales_14d, 0.0) AS sales_14d,
           CAST(CASE WHEN coalesce(a.active_rows, 0) >= 20 THEN 1 ELSE 0 END AS INTEGER) AS result_type
    FROM valid v LEFT JOIN activity a ON v.id = a.product_id
)
SELECT id, pro_sku, pt, sales_14d, sales_14d * 0.5 AS prediction FROM routed WHERE result_type = 0
