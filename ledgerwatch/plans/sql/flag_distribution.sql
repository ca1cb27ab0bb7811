SELECT risk_tier, payment_system, flag, count(*) AS n_payments,
    count(*) / sum(count(*)) OVER (PARTITION BY risk_tier, payment_system) AS share,
    coalesce(sum(amount), 0) AS total_amount, avg(score) AS mean_score
FROM (SELECT coalesce(COLUMNS(['risk_tier', 'payment_system', 'flag']), 'none'), amount, score FROM {distinct_archive})
GROUP BY risk_tier, payment_system, flag
