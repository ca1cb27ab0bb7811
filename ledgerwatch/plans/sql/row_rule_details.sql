WITH p AS (SELECT * FROM {distinct_payments} LEFT JOIN payer_profiles ON customer_id = payer_id)
SELECT tx_id, 'high_value' AS rule_name, 80 AS score, 'amount >= 100000.0' AS reason, amount AS evidence
FROM p WHERE amount >= 100000
UNION ALL SELECT tx_id, 'non_kyc_large', 70, 'non-KYC amount >= 10000.0', amount
FROM p WHERE NOT kyc_verified AND amount >= 10000
UNION ALL SELECT tx_id, 'rtgs_small', 30, 'RTGS used for unusually small amount', amount
FROM p WHERE payment_system = 'RTGS' AND amount < 200000
UNION ALL SELECT tx_id, 'time_of_day', 20, 'tx at unusual hour ' || hour(ts), hour(ts)
FROM p WHERE hour(ts) <= 5 AND amount >= 1000
UNION ALL SELECT tx_id, 'round_number', 15, 'round-number pattern multiple of 1000', amount
FROM p WHERE amount % 1000 = 0
