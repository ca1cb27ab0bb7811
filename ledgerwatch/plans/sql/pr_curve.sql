WITH scores AS {labelled_scores},
points AS (
    SELECT DISTINCT model_name, dense_rank() OVER (PARTITION BY model_name ORDER BY prob_str) AS point_no,
        prob_str AS threshold, count(*) OVER flagged AS n_flagged,
        count(*) FILTER (label = 'STR_review') OVER flagged AS n_true,
        count(*) FILTER (label = 'STR_review') OVER (PARTITION BY model_name) AS positives
    FROM scores WINDOW flagged AS (PARTITION BY model_name ORDER BY prob_str DESC)
)
SELECT * EXCLUDE positives, n_true / n_flagged AS precision, coalesce(n_true / nullif(positives, 0), 1) AS recall
FROM points
UNION ALL SELECT model_name, max(point_no) + 1, NULL, 0, 0, 1, 0 FROM points GROUP BY model_name
