SELECT tx_id, payer_id AS sender, beneficiary_id AS receiver, amount, kyc_verified,
    coalesce(NOT kyc_verified AND amount > 5000, false) AS flagged,
    CASE WHEN flagged THEN 'non-kyc large amount' ELSE '' END AS reason
FROM {distinct_payments} LEFT JOIN payer_profiles ON customer_id = payer_id
