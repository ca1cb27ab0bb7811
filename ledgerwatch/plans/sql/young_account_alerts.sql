SELECT tx_id, payer_id, ts, amount, floor((epoch_us(ts) - epoch_us(created_at)) / 86400e6)::INT AS account_days,
    kyc_verified
FROM {distinct_payments} JOIN payer_profiles ON customer_id = payer_id
WHERE account_days < 90 AND amount >= 10000
