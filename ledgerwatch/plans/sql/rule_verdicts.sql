-- Each row of the table "considered", judged by the ten standard rules.
SELECT *, {flag_of_score} AS flag FROM (
    SELECT *, [hit.name FOR hit IN hits] AS rules, coalesce(list_sum([hit.weight FOR hit IN hits]), 0)::INT AS score
    FROM (
        SELECT *, [hit FOR hit IN [
            ('high_value', 80, amount >= 100000),
            ('non_kyc_large', 70, NOT kyc_verified AND amount >= 10000),
            ('rtgs_small', 30, payment_system = 'RTGS' AND amount < 200000),
            ('sanctions', 100, sanctioned),
            ('velocity', 40, n_recent >= 5),
            ('structuring', 50, n_small >= 6),
            ('dormant_spike', 45, idle_days >= 90 AND amount > 5000),
            ('time_of_day', 20, hour(ts) <= 5 AND amount >= 1000),
            ('round_number', 15, amount % 1000 = 0),
            ('reversal_loop', 60, n_reversed >= 4)
        ]::STRUCT(name VARCHAR, weight INT, fired BOOLEAN)[] IF hit.fired] AS hits
        FROM {payment_facts}
    )
)
