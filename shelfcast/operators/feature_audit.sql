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
),
series AS (
    SELECT DISTINCT id AS product_id, pt FROM routed WHERE result_type = 1
),
horizons(horizon) AS (VALUES (14)),
points AS (
    SELECT s.product_id, s.pt, h.horizon, CAST(i AS INTEGER) AS point_index,
           CAST(CASE WHEN i = 30 THEN DATE '2024-03-23'
                     ELSE DATE '2024-03-23' - to_days(CAST(h.horizon + i AS INTEGER)) END AS DATE) AS anchor_date
    FROM series s CROSS JOIN horizons h CROSS JOIN range(0, 31) r(i)
),
history AS (
    SELECT product_id, pt, sale_date, coalesce(count, 0.0) AS q
    FROM sales WHERE sale_date IS NOT NULL AND sale_date < DATE '2024-03-23'
),
windowed AS (
    SELECT p.product_id, p.pt, p.horizon, p.point_index, p.anchor_date,
           min(CASE WHEN h.sale_date >= p.anchor_date - 1 THEN h.q END) AS f0,
           min(CASE WHEN h.sale_date >= p.anchor_date - 7 THEN h.q END) AS f1,
           max(CASE WHEN h.sale_date >= p.anchor_date - 7 THEN h.q END) AS f2,
           sum(CASE WHEN h.sale_date >= p.anchor_date - 7 THEN h.q END) AS f3,
           min(CASE WHEN h.sale_date >= p.anchor_date - 14 THEN h.q END) AS f4,
           max(CASE WHEN h.sale_date >= p.anchor_date - 14 THEN h.q END) AS f5,
           sum(CASE WHEN h.sale_date >= p.anchor_date - 14 THEN h.q END) AS f6,
           min(h.q) AS f7, max(h.q) AS f8, sum(h.q) AS f9
    FROM points p
    LEFT JOIN history h
      ON h.product_id = p.product_id AND h.pt = p.pt
     AND h.sale_date >= p.anchor_date - 30 AND h.sale_date < p.anchor_date
    GROUP BY p.product_id, p.pt, p.horizon, p.point_index, p.anchor_date
),
labelled AS (
    SELECT p.product_id, p.pt, p.horizon, p.point_index,
           CASE WHEN p.point_index = 30 THEN NULL ELSE coalesce(sum(h.q), 0.0) END AS label
    FROM points p
    LEFT JOIN history h
      ON h.product_id = p.product_id AND h.pt = p.pt
     AND h.sale_date >= p.anchor_date AND h.sale_date < p.anchor_date + to_days(CAST(p.horizon AS INTEGER))
     AND p.point_index < 30
    GROUP BY p.product_id, p.pt, p.horizon, p.point_index
),
raw AS (
    SELECT w.product_id, w.pt, w.horizon, w.point_index, w.anchor_date, l.label,
           [coalesce(f0, 0.0), coalesce(f1, 0.0), coalesce(f2, 0.0), coalesce(f3, 0.0),
            coalesce(f4, 0.0), coalesce(f5, 0.0), coalesce(f6, 0.0), coalesce(f7, 0.0),
            coalesce(f8, 0.0), coalesce(f9, 0.0)]::DOUBLE[] AS features
    FROM windowed w JOIN labelled l USING (product_id, pt, horizon, point_index)
),
scaled AS (
    SELECT r.*,
           list_transform(range(1, 11), lambda j:
               CASE WHEN b.hi[j] = b.lo[j] THEN 1.0
                    ELSE (r.features[j] - b.lo[j]) / (b.hi[j] - b.lo[j]) END) AS scaled
    FROM raw r
    JOIN (SELECT product_id, pt, horizon,
                 [min(features[1]), min(features[2]), min(features[3]), min(features[4]), min(features[5]),
                  min(features[6]), min(features[7]), min(features[8]), min(features[9]), min(features[10])] AS lo,
                 [max(features[1]), max(features[2]), max(features[3]), max(features[4]), max(features[5]),
                  max(features[6]), max(features[7]), max(features[8]), max(features[9]), max(features[10])] AS hi
          FROM raw GROUP BY ALL) b USING (product_id, pt, horizon)
)
SELECT product_id, pt, point_index, CAST(k - 1 AS INTEGER) AS position,
       ['min_1d', 'min_7d', 'max_7d', 'sum_7d', 'min_14d', 'max_14d', 'sum_14d', 'min_30d', 'max_30d', 'sum_30d'][k] AS feature_name,
       features[k] AS raw, scaled[k] AS scaled, label
FROM scaled CROSS JOIN range(1, 11) r(k)
