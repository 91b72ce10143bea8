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
SELECT product_id, count, create_date, sale_date, pt, update_time FROM sales
