WITH baseline AS (SELECT DISTINCT payment_id, payer_id, amount FROM payment_history WHERE amount > 0 AND NOT isnan(amount)),
usual AS (SELECT payer_id, count(*) AS n_baseline, median(amount) AS usual_amount FROM baseline GROUP BY payer_id)
SELECT tx_id, payer_id, amount, coalesce(n_baseline, 0) AS n_baseline, usual_amount, amount / usual_amount AS amount_ratio,
    CASE WHEN amount IS NOT NULL
         THEN (SELECT count(*) FROM baseline b WHERE b.payer_id = p.payer_id AND b.amount < p.amount) / usual.n_baseline
    END AS share_below
FROM {distinct_payments} p LEFT JOIN usual USING (payer_id)
