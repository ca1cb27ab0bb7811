WITH considered AS {distinct_payments},
facts AS {payment_facts},
configured AS (
    SELECT config_version, rule.rule_name, map_from_entries(coalesce(rule.params, [])) AS s
    FROM (SELECT config_version, unnest(rule_list) AS rule FROM rule_configs)
),
window_counts AS (
    SELECT config_version, rule_name, p.tx_id, count(*) AS n
    FROM configured, considered p
    JOIN considered h ON h.payer_id = p.payer_id AND h.ts <= p.ts AND (h.ts < p.ts OR h.tx_id <= p.tx_id)
    WHERE rule_name IN ('velocity', 'structuring') AND CASE rule_name
        WHEN 'velocity' THEN epoch_us(p.ts) - epoch_us(h.ts) <= coalesce(s['velocity_count_window_minutes'], 10) * 60e6
        ELSE epoch_us(p.ts) - epoch_us(h.ts) <= coalesce(s['structuring_window_hours'], 24) * 3600e6
            AND h.beneficiary_id = p.beneficiary_id AND h.amount <= coalesce(s['structuring_small_amount'], 20000) END
    GROUP BY ALL
),
points AS (
    SELECT config_version, tx_id, sum(CASE
        WHEN rule_name = 'high_value' AND amount >= coalesce(s['high_value_threshold'], 100000)
            THEN coalesce(s['weight'], 80)
        WHEN rule_name = 'non_kyc_large' AND NOT kyc_verified
            AND amount >= coalesce(s['non_kyc_amount_threshold'], 10000) THEN coalesce(s['weight'], 70)
        WHEN rule_name = 'rtgs_small' AND payment_system = 'RTGS'
            AND amount < coalesce(s['rtgs_minimum_indicator'], 200000) THEN coalesce(s['weight'], 30)
        WHEN rule_name = 'sanctions' AND sanctioned THEN coalesce(s['weight'], 100)
        WHEN rule_name = 'velocity' AND n >= coalesce(s['velocity_tx_count_threshold'], 5)
            THEN coalesce(s['weight'], 40)
        WHEN rule_name = 'structuring' AND beneficiary_id IS NOT NULL
            AND coalesce(n, 0) >= coalesce(s['structuring_split_count'], 6) THEN coalesce(s['weight'], 50)
        WHEN rule_name = 'dormant_spike' AND idle_days >= coalesce(s['dormant_spike_days'], 90)
            AND amount > coalesce(s['dormant_trigger_amount'], 5000) THEN coalesce(s['weight'], 45)
        WHEN rule_name = 'time_of_day' AND amount >= coalesce(s['time_of_day_min_amount'], 1000)
            AND hour(ts) BETWEEN coalesce(s['unusual_start_hour'], 0) AND coalesce(s['unusual_end_hour'], 5)
            THEN coalesce(s['weight'], 20)
        WHEN rule_name = 'round_number' AND amount % coalesce(s['round_multiple'], 1000) = 0
            THEN coalesce(s['weight'], 15)
        WHEN rule_name = 'reversal_loop' AND n_reversed >= coalesce(s['reversal_loop_count'], 4)
            THEN coalesce(s['weight'], 60) END) AS total
    FROM facts CROSS JOIN configured LEFT JOIN window_counts USING (config_version, rule_name, tx_id)
    GROUP BY ALL
),
scored AS (
    SELECT rule_configs.*, payer_id, flag AS default_flag, coalesce(total, 0) AS score
    FROM rule_configs CROSS JOIN {rule_engine_audit} LEFT JOIN points USING (config_version, tx_id)
)
SELECT config_version, default_flag,
    CASE WHEN score >= coalesce(str_threshold, 120) THEN 'STR'
         WHEN score >= coalesce(high_risk_threshold, 80) THEN 'High-Risk'
         WHEN score >= coalesce(medium_threshold, 40) THEN 'Medium' ELSE 'Low' END AS flag,
    count(*) AS n_payments, count(DISTINCT payer_id) AS n_payers, sum(score)::BIGINT AS score_sum
FROM scored GROUP BY ALL
