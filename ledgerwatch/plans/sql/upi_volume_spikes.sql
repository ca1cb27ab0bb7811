WITH hours AS (
    SELECT date_trunc('hour', ts) AS hour_start, count(*) AS n_payments
    FROM {distinct_payments} WHERE payment_system = 'UPI' GROUP BY ALL
),
compared AS (
    SELECT *, CASE WHEN hour_start::DATE >= (SELECT min(hour_start)::DATE FROM hours) + 7 THEN (
        SELECT coalesce(sum(e.n_payments), 0) / 7 FROM hours e
        WHERE hour(e.hour_start) = hour(h.hour_start) AND h.hour_start::DATE - e.hour_start::DATE BETWEEN 1 AND 7
    ) END AS baseline
    FROM hours h
)
SELECT *, n_payments / nullif(baseline, 0) AS spike_ratio, coalesce(spike_ratio >= 2, false) AS is_spike FROM compared
