WITH considered AS {distinct_payments}
SELECT tx_id, payer_id, beneficiary_id, ts, n_small,
    n_small || ' small txs to ' || beneficiary_id || ' in 24h' AS reason
FROM {history_counts} WHERE n_small >= 6
