WITH considered AS {distinct_payments}
SELECT tx_id, payer_id, ts, n_reversed::INT AS n_reversed, n_reversed || ' reversals in recent history' AS reason
FROM {history_counts} WHERE n_reversed >= 4
