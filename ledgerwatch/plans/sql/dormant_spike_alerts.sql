SELECT tx_id, payer_id, ts, amount, floor((epoch_us(ts) - epoch_us(last_active)) / 86400e6)::INT AS days_dormant,
    'dormant ' || days_dormant || ' days then spike' AS reason
FROM {distinct_payments} JOIN payer_profiles ON customer_id = payer_id
WHERE days_dormant >= 90 AND amount > 5000
