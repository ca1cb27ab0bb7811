WITH considered AS {distinct_payments}
SELECT tx_id, ts, payer_id, beneficiary_id, score, flag, rules FROM {rule_verdicts}
