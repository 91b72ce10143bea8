WITH RECURSIVE proper AS (
    SELECT DISTINCT product_id AS parent, composition_id AS child
    FROM product_composition
    WHERE product_id IS NOT NULL AND composition_id IS NOT NULL AND product_id <> composition_id
),
reach(node) AS (
    SELECT CAST(id AS VARCHAR) FROM product
    UNION
    SELECT p.child FROM reach r JOIN proper p ON p.parent = r.node
),
closure(src, dst) AS (
    SELECT parent, child FROM proper
    UNION
    SELECT c.src, p.child FROM closure c JOIN proper p ON p.parent = c.dst
),
looped AS (
    SELECT p.parent, p.child FROM proper p JOIN closure c ON c.src = p.child AND c.dst = p.parent
),
groups AS (
    SELECT product_id, composition_id, composition_num, count(*) AS occurrences
    FROM product_composition
    GROUP BY ALL
),
flagged AS (
    SELECT g.*,
           EXISTS (SELECT 1 FROM looped l WHERE l.parent = g.product_id AND l.child = g.composition_id) AS on_cycle,
           coalesce(EXISTS (SELECT 1 FROM reach r WHERE r.node = g.product_id), false) AS reachable
    FROM groups g
)
SELECT product_id, composition_id, composition_num, problem, occurrences, reachable
FROM flagged,
     unnest([
         CASE WHEN product_id IS NULL THEN 'null_parent' END,
         CASE WHEN composition_id IS NULL THEN 'null_child' END,
         CASE WHEN composition_num IS NULL THEN 'null_quantity' END,
         CASE WHEN product_id = composition_id THEN 'self_edge' END,
         CASE WHEN occurrences >= 2 THEN 'repeated' END,
         CASE WHEN on_cycle THEN 'cycle' END
     ]) AS t(problem)
WHERE problem IS NOT NULL
