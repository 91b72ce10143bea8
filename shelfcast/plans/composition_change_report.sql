WITH RECURSIVE roots AS (
    SELECT DISTINCT CAST(id AS VARCHAR) AS root FROM product
),
followed AS (
    SELECT product_id AS parent, composition_id AS child, composition_num AS num
    FROM product_composition
    WHERE product_id IS NOT NULL AND (composition_id IS NULL OR composition_id <> product_id)
),
parents AS (SELECT DISTINCT parent FROM followed),
walk(root, node, quantity, depth, path) AS (
    SELECT root, root, CAST(1.0 AS DOUBLE), 0, [root] FROM roots
    UNION ALL
    SELECT w.root, f.child, w.quantity * f.num, w.depth + 1, list_append(w.path, f.child)
    FROM walk w JOIN followed f ON f.parent = w.node
),
leaves AS (
    SELECT * FROM walk w WHERE NOT EXISTS (SELECT 1 FROM parents p WHERE p.parent = w.node)
),
explosion AS (
    SELECT root AS product_id, node AS composition_id, sum(quantity) AS composition_num
    FROM leaves GROUP BY ALL
),
old AS (
    SELECT product_id, composition_id, sum(composition_num) AS old_num
    FROM composition WHERE pt = 0 GROUP BY ALL
),
new AS (
    SELECT CAST(product_id AS BIGINT) AS product_id, CAST(composition_id AS BIGINT) AS composition_id,
           sum(composition_num) AS new_num
    FROM explosion GROUP BY ALL
)
SELECT product_id, composition_id, o.old_num, n.new_num,
       CASE WHEN o.old_num IS NULL THEN 'added'
            WHEN n.new_num IS NULL THEN 'removed'
            WHEN abs(n.new_num - o.old_num) > 1e-9 * greatest(1.0, abs(o.old_num)) THEN 'changed'
            ELSE 'same' END AS change
FROM old o FULL OUTER JOIN new n USING (product_id, composition_id)
