WITH days AS (
    SELECT payer_id, ts::DATE AS tx_date, count(*) FILTER (hour(ts) <= 5) AS n_night, count(*) AS n_day
    FROM {distinct_payments} GROUP BY ALL
)
SELECT d.*, coalesce(sum(e.n_day), 0)::BIGINT AS n_prior, sum(e.n_night) / sum(e.n_day) AS prior_night_share,
    prior_night_share * d.n_day AS expected_night
FROM days d LEFT JOIN days e ON e.payer_id = d.payer_id AND e.tx_date < d.tx_date
WHERE d.n_night > 0 GROUP BY d.payer_id, d.tx_date, d.n_night, d.n_day
