WITH considered AS {punctual_payments}
SELECT tx_id, payer_id, ts, false AS is_late, score, flag, rules FROM {rule_verdicts}
UNION ALL SELECT tx_id, payer_id, ts, true, NULL, NULL, NULL FROM {distinct_payments} ANTI JOIN considered USING (tx_id)
