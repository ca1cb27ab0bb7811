WITH p AS {distinct_payments}
SELECT r.tx_id AS reversal_tx_id, o.tx_id AS original_tx_id, payer_id, beneficiary_id, amount,
    epoch_us(r.ts) - epoch_us(o.ts) AS gap_micros
FROM p r JOIN p o USING (payer_id, beneficiary_id, amount)
WHERE r.status = 'reversed' AND o.status IS DISTINCT FROM 'reversed'
    AND (o.ts, o.tx_id) < (r.ts, r.tx_id) AND o.ts >= r.ts - INTERVAL 10 MINUTE
QUALIFY row_number() OVER (PARTITION BY r.tx_id ORDER BY o.ts DESC, o.tx_id DESC) = 1
