WITH features AS {payment_features},
trees AS (SELECT * FROM model_trees WHERE model_name = 'saved_isolation'),
paths AS (
    SELECT tx_id, avg(steps + CASE WHEN cover <= 2 THEN cover - 1
                                   ELSE 2 * (ln(cover - 1) + 0.5772156649) - 2 * (cover - 1) / cover END) AS mean_path,
        pow(2, -mean_path / (2 * (ln(255) + 0.5772156649) - 2 * 255 / 256)) AS raw_score
    FROM {reached_leaves} GROUP BY tx_id
)
SELECT * REPLACE (CASE WHEN anom_score < 1e-9 THEN 0 ELSE anom_score END AS anom_score) FROM (
    SELECT *,
        (raw_score - min(raw_score) OVER ()) / (max(raw_score) OVER () - min(raw_score) OVER () + 1e-12) AS anom_score
    FROM paths
)
