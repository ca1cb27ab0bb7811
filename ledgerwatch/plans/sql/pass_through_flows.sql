WITH transfers AS (
    SELECT * FROM {distinct_payments}
    WHERE amount > 0 AND beneficiary_id <> payer_id AND coalesce(status NOT IN ('blocked', 'reversed'), true)
)
SELECT t.tx_id, t.ts, t.payer_id, t.beneficiary_id AS account_id, t.amount AS amount_in, count(*) AS n_onward,
    count(DISTINCT o.beneficiary_id) AS n_beneficiaries, sum(o.amount) AS amount_out,
    sum(o.amount) / t.amount AS out_ratio, first(o.tx_id ORDER BY o.ts, o.tx_id) AS first_onward_tx_id,
    epoch_us(min(o.ts)) - epoch_us(t.ts) AS gap_micros
FROM transfers t JOIN transfers o ON o.payer_id = t.beneficiary_id AND o.ts > t.ts AND o.ts <= t.ts + INTERVAL 24 HOUR
GROUP BY t.tx_id, t.ts, t.payer_id, t.beneficiary_id, t.amount
