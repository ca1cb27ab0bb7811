SELECT rule_name, path, text_value, count(DISTINCT payer_id) AS n_payers, count(DISTINCT tx_id) AS n_records,
    min(ts) AS first_ts, max(ts) AS last_ts
FROM {evidence_at_any_position} JOIN {distinct_payments} USING (tx_id)
WHERE text_value <> '' GROUP BY ALL HAVING n_payers >= 2
