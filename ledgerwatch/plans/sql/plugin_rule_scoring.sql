WITH tests AS (
    SELECT tx_id, coalesce(risk_tier = 'high' AND amount >= 10000, false) AS mismatch,
        coalesce(payer_id LIKE '%7' OR beneficiary_id LIKE '%7', false) AS listed,
        coalesce(amount % 1000 = 0, false) AS is_round
    FROM {distinct_payments} LEFT JOIN payer_profiles ON customer_id = payer_id
)
SELECT tx_id, 45 * mismatch::INT + 100 * listed::INT - 10 * is_round::INT AS score, {flag_of_score} AS flag,
    list_where(['tier_mismatch', 'sanctions'], [mismatch, listed]) AS rules
FROM tests
