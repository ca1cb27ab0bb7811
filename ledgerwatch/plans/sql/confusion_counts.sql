WITH classes(name) AS (VALUES ('Normal'), ('STR_review'), ('Suspicious'))
SELECT model_name, t.name AS true_class, p.name AS predicted_class,
    count(*) FILTER (label = t.name AND predicted = p.name) AS n_payments
FROM {labelled_scores}, classes t, classes p GROUP BY ALL
