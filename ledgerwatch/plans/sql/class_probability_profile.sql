WITH classes AS (
    SELECT model_name, class_name, avg(score) AS mean_prob, count(*) FILTER (label = class_name) AS n_true,
        n_true / count(*) AS true_share
    FROM {scores_by_class} GROUP BY model_name, class_name
),
targets AS (
    SELECT model_name, coalesce(min(class_name) FILTER (class_name <> 'Normal' AND n_true > 0),
                                first(class_name ORDER BY mean_prob DESC, class_name)) AS target
    FROM classes GROUP BY model_name
)
SELECT classes.*, class_name = target AS is_target FROM classes JOIN targets USING (model_name)
