WITH peers AS (
    SELECT tx_id, payer_id, coalesce(risk_tier, 'unknown') AS risk_tier,
        coalesce(payment_system, 'unknown') AS payment_system, amount
    FROM {distinct_payments} LEFT JOIN payer_profiles ON customer_id = payer_id WHERE amount IS NOT NULL
),
limits AS (
    SELECT risk_tier, payment_system, list_sort(list(amount))[ceil(99 * count(*) / 100)::BIGINT] AS amount_limit,
        count(*) AS n_peers
    FROM peers GROUP BY ALL
)
SELECT * FROM peers JOIN limits USING (risk_tier, payment_system) WHERE amount > amount_limit
