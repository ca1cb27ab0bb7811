-- The alerts among the table "considered", merged into cases.
WITH alerts AS (
    SELECT *, coalesce(ts > lag(ts) OVER (PARTITION BY payer_id ORDER BY ts, tx_id) + INTERVAL 24 HOUR, true) AS opens
    FROM {rule_verdicts} WHERE flag <> 'Low'
), numbered AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY payer_id ORDER BY ts, tx_id) AS case_no FROM alerts
)
SELECT first(tx_id ORDER BY ts, tx_id) AS case_id, payer_id, min(ts) AS first_ts, max(ts) AS last_ts,
    count(*) AS n_alerts, sum(amount) AS total_amount, max(score) AS max_score, arg_max(flag, score) AS flag,
    list_sort(list_distinct(flatten(list(rules)))) AS rules
FROM numbered GROUP BY payer_id, case_no
