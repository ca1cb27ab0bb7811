WITH counts AS (
    SELECT model_name, class_name AS row_name, count(*) FILTER (label = class_name) AS support,
        count(*) FILTER (predicted = class_name) AS called,
        count(*) FILTER (label = class_name AND predicted = class_name) AS correct
    FROM {scores_by_class} GROUP BY ALL
),
classes AS (
    SELECT *, coalesce(correct / nullif(called, 0), 0) AS p, coalesce(correct / nullif(support, 0), 0) AS r,
        coalesce(2 * p * r / nullif(p + r, 0), 0) AS f
    FROM counts WHERE support + called > 0
)
SELECT model_name, row_name, p AS precision, r AS recall, f AS f1, support FROM classes
UNION ALL SELECT model_name, 'macro avg', avg(p), avg(r), avg(f), sum(support)::BIGINT FROM classes GROUP BY ALL
UNION ALL SELECT model_name, 'weighted avg', weighted_avg(p, support), weighted_avg(r, support),
    weighted_avg(f, support), sum(support)::BIGINT FROM classes GROUP BY model_name
UNION ALL SELECT model_name, 'accuracy', sum(correct) / sum(support) AS share, share, share, sum(support)::BIGINT
FROM classes GROUP BY model_name
