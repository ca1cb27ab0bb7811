WITH hits AS (
    SELECT tx_id, unnest(list_distinct(reasons)) AS reason, list_unique(reasons) AS n_reasons FROM {distinct_archive}
)
SELECT reason, count(*) AS n_payments, count(flag_id) AS n_reviewed, count(*) FILTER (flag = 'STR') AS n_confirmed,
    n_confirmed / nullif(n_reviewed, 0) AS confirm_rate, count(*) FILTER (n_reasons = 1) AS n_sole,
    avg(prob_str) AS mean_prob_str
FROM hits LEFT JOIN {stream_latest_flags} USING (tx_id)
LEFT JOIN (SELECT DISTINCT * FROM model_scores WHERE model_name = 'boosted') USING (tx_id)
GROUP BY reason
