-- The leaf that each row of the table "features" reaches in each of the table "trees".
WITH RECURSIVE tree_nodes AS (
    SELECT tree_id, class_name, generate_subscripts(nodes, 1) - 1 AS node, unnest(nodes, max_depth := 2) FROM trees
),
cells AS (
    UNPIVOT (SELECT tx_id, COLUMNS(* EXCLUDE tx_id)::DOUBLE FROM features)
    ON COLUMNS(* EXCLUDE tx_id) INTO NAME feature VALUE x
),
walk(tx_id, tree_id, node, steps) AS (
    SELECT tx_id, tree_id, 0, 0 FROM features, trees
    UNION ALL
    SELECT tx_id, tree_id, CASE WHEN x > threshold THEN right_node ELSE left_node END, steps + 1
    FROM walk JOIN tree_nodes USING (tree_id, node) LEFT JOIN cells USING (tx_id, feature)
    WHERE feature IS NOT NULL
)
SELECT tx_id, class_name, steps, cover, outputs FROM walk JOIN tree_nodes USING (tree_id, node) WHERE feature IS NULL
