SELECT *, row_number() OVER (ORDER BY f1 DESC, model_name <> 'forest', model_name) = 1 AS chosen FROM (
    SELECT model_name, threshold, "precision", recall, 2 * "precision" * recall / ("precision" + recall + 1e-12) AS f1
    FROM {pr_curve} WHERE threshold IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY model_name ORDER BY f1 DESC, threshold) = 1
)
