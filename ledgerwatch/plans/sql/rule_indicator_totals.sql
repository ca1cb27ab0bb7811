WITH audit AS {rule_engine_audit},
totals AS (
    SELECT 'rule_' || name AS rule_column, (SELECT count(*) FROM audit WHERE list_contains(rules, name)) AS n_hits
    FROM unnest(['high_value', 'non_kyc_large', 'rtgs_small', 'sanctions', 'velocity', 'structuring', 'dormant_spike',
                 'time_of_day', 'round_number', 'reversal_loop']) AS names(name)
)
SELECT *, n_hits / nullif((SELECT count(*) FROM audit), 0) AS hit_rate,
    row_number() OVER (ORDER BY n_hits DESC, rule_column)::INT AS hit_rank
FROM totals
