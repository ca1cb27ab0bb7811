SELECT date_trunc('hour', ts) AS hour_start, coalesce(payment_system, 'none') AS payment_system, count(*) AS n_payments,
    coalesce(sum(amount), 0) AS total_amount, count(*) FILTER (received_at > ts + INTERVAL 1 HOUR) AS n_late
FROM {distinct_payments} GROUP BY ALL
