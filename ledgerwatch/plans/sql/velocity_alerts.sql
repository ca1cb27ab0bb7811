WITH considered AS {distinct_payments}
SELECT tx_id, payer_id, ts, n_recent, n_recent || ' txs in 10m' AS reason FROM {history_counts} WHERE n_recent >= 5
