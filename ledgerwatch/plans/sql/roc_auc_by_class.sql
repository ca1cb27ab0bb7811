-- The rank-sum form of the area, with tied scores sharing their mean rank.
WITH ranked AS (
    SELECT model_name, class_name, label = class_name AS positive,
        rank() OVER (PARTITION BY model_name, class_name ORDER BY score)
            + (count(*) OVER (PARTITION BY model_name, class_name, score) - 1) / 2 AS mean_rank
    FROM {scores_by_class}
),
classes AS (
    SELECT model_name, class_name, count(*) FILTER (positive) AS n_positive,
        count(*) FILTER (NOT positive) AS n_negative,
        (sum(mean_rank) FILTER (positive) - n_positive * (n_positive + 1) / 2)
            / nullif(n_positive * n_negative, 0) AS auc
    FROM ranked GROUP BY model_name, class_name
)
SELECT * FROM classes
UNION ALL SELECT model_name, 'macro', NULL, NULL, CASE WHEN count(auc) = 3 THEN avg(auc) END
FROM classes GROUP BY model_name
