WITH considered AS {punctual_payments}
SELECT tx_id, payer_id, ts, n_recent FROM {history_counts} WHERE n_recent >= 5
