-- The eleven features of each row of the table "facts".
SELECT tx_id, amount, CASE WHEN amount > -1 THEN ln(1 + amount) END AS log_amount, hour(ts)::INT AS hour,
    (kyc_verified IS TRUE)::INT AS is_kyc,
    (coalesce(payment_system, 'UPI') = 'NEFT')::INT AS ps_neft,
    (coalesce(payment_system, 'UPI') = 'RTGS')::INT AS ps_rtgs,
    (coalesce(payment_system, 'UPI') = 'UPI')::INT AS ps_upi,
    coalesce(amount % 1000 = 0, false)::INT AS is_round_1000,
    coalesce(floor((epoch_us(TIMESTAMP '2025-05-01') - epoch_us(last_active)) / 86400e6), 999)::INT AS days_dormant,
    n_recent AS velocity_10m, all_reversals AS reversal_count
FROM facts
