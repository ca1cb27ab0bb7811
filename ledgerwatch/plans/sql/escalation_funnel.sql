SELECT *, n_payments / sum(n_payments) OVER (PARTITION BY rule_flag) AS share_of_rule_flag FROM (
    SELECT coalesce(flag, 'none') AS rule_flag, coalesce(ml_label, 'none') AS ml_label, final_flag,
        count(*) AS n_payments
    FROM {blended_risk} JOIN {distinct_archive} USING (tx_id) GROUP BY ALL
)
