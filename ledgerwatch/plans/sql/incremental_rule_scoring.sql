WITH early AS (
    WITH considered AS (SELECT * FROM {distinct_payments} WHERE received_at < TIMESTAMP '2025-04-01')
    SELECT tx_id, score AS early_score FROM {rule_verdicts}
)
SELECT tx_id, CASE WHEN early_score IS NULL THEN 2 ELSE 1 END AS first_run, coalesce(early_score, score) AS first_score,
    score, flag, score <> first_score AS revised
FROM {rule_engine_audit} LEFT JOIN early USING (tx_id)
