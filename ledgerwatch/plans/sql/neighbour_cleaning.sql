WITH training AS {training_rows},
pairs AS NOT MATERIALIZED (
    SELECT a.tx_id, b.tx_id AS other_id, b.label AS other_label,
        round(list_distance(a.features, b.features), 6) AS distance
    FROM training a JOIN training b ON a.tx_id <> b.tx_id
),
nearest AS (
    SELECT tx_id, other_label
    FROM pairs JOIN (SELECT tx_id, list_max(min(distance, 3)) AS third FROM pairs GROUP BY tx_id) USING (tx_id)
    WHERE distance <= third
    QUALIFY row_number() OVER (PARTITION BY tx_id ORDER BY distance, other_id) <= 3
)
SELECT tx_id, label, count(*) FILTER (other_label = label)::INT AS n_agree, n_agree = count(other_label) AS kept
FROM training LEFT JOIN nearest USING (tx_id) GROUP BY tx_id, label
