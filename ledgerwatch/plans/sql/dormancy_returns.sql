WITH spaced AS (
    SELECT *, lag(ts) OVER (PARTITION BY payer_id ORDER BY ts, payment_id) AS previous
    FROM (SELECT DISTINCT * FROM payment_history)
)
SELECT back.payment_id, payer_id, back.ts, (epoch_us(back.ts) - epoch_us(back.previous)) // 86400000000 AS silent_days,
    count(*) AS n_first_day, sum(p.amount) FILTER (NOT isnan(p.amount)) AS amount_first_day
FROM spaced back JOIN spaced p USING (payer_id)
WHERE back.ts >= back.previous + INTERVAL 90 DAY AND p.ts BETWEEN back.ts AND back.ts + INTERVAL 1 DAY
GROUP BY ALL
