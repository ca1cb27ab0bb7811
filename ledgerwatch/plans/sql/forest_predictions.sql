-- The saved forest applied to the table "features".
WITH trees AS (SELECT * FROM model_trees WHERE model_name = 'saved_forest')
SELECT *, {label_of_probability} AS ml_label FROM (
    SELECT tx_id, avg(outputs[1]) AS prob_normal, avg(outputs[2]) AS prob_str, avg(outputs[3]) AS prob_suspicious
    FROM {reached_leaves} GROUP BY tx_id
)
