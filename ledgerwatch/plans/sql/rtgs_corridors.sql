SELECT payer_id, beneficiary_id, risk_tier, count(*) AS n_payments, count(*) FILTER (amount < 200000) AS n_small,
    sum(amount) AS total_amount, max(amount) AS max_amount,
    count(*) / sum(count(*)) OVER (PARTITION BY payer_id) AS payer_share
FROM {distinct_payments} LEFT JOIN payer_profiles ON customer_id = payer_id
WHERE payment_system = 'RTGS' AND beneficiary_id IS NOT NULL GROUP BY payer_id, beneficiary_id, risk_tier
