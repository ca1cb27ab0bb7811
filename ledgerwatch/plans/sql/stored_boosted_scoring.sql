WITH features AS (
    SELECT f.*, score::DOUBLE AS det_score FROM {payment_features} f JOIN {screening_audit} USING (tx_id)
),
trees AS (SELECT * FROM model_trees WHERE model_name = 'saved_boosted'),
margins AS (
    SELECT tx_id, sum(outputs[1]) FILTER (class_name = 'Normal') AS a,
        sum(outputs[1]) FILTER (class_name = 'STR_review') AS b, sum(outputs[1]) FILTER (class_name = 'Suspicious') AS c
    FROM {reached_leaves} GROUP BY tx_id
)
SELECT tx_id, det_score, exp(a) / total AS prob_normal, exp(b) / total AS prob_str, exp(c) / total AS prob_suspicious,
    CASE round(greatest(a, b, c), 9)
        WHEN round(a, 9) THEN 'Normal' WHEN round(b, 9) THEN 'STR_review' ELSE 'Suspicious' END AS predicted
FROM (SELECT *, exp(a) + exp(b) + exp(c) AS total FROM margins) JOIN features USING (tx_id)
