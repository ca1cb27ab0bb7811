WITH considered AS {distinct_payments},
checked AS (
    SELECT *, [hit FOR hit IN [
        ('ip_reputation', 90, NOT device_ok),
        ('high_absolute_value', 80, amount >= 100000),
        ('non_kyc_high_amount', 70, NOT kyc_verified AND amount >= 10000),
        ('rtgs_unusual_small_amount', 30, payment_system = 'RTGS' AND amount < 200000),
        ('sanctions_hit', 100, sanctioned),
        ('high_velocity', 40, n_recent >= 5),
        ('structuring_suspected', 50, n_recent >= 6 AND amount < 20000),
        ('dormant_account_spike', 45, idle_days >= 90 AND amount > 5000),
        ('reversal_loop', 60, n_reversed >= 4)
    ]::STRUCT(name VARCHAR, weight INT, fired BOOLEAN)[] IF hit.fired] AS hits
    FROM {payment_facts} JOIN {ip_block_status} USING (tx_id)
)
SELECT *, {flag_of_score} AS flag FROM (
    SELECT tx_id, ts, payer_id, new_status AS status, kyc_verified, risk_tier, device_ok,
        coalesce(list_sum([hit.weight FOR hit IN hits]), 0)::INT AS score, [hit.name FOR hit IN hits] AS reasons
    FROM checked
)
