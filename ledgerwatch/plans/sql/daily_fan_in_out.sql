WITH p AS (SELECT *, ts::DATE AS tx_date FROM {distinct_payments}),
sent AS (
    SELECT tx_date, payer_id AS party_id, count(*) AS n, count(DISTINCT beneficiary_id) AS fan, sum(amount) AS total
    FROM p GROUP BY ALL
),
received AS (
    SELECT tx_date, beneficiary_id AS party_id, count(*) AS n, count(DISTINCT payer_id) AS fan, sum(amount) AS total
    FROM p WHERE beneficiary_id IS NOT NULL GROUP BY ALL
)
SELECT tx_date, party_id,
    coalesce(s.n, 0) AS n_sent, coalesce(s.fan, 0) AS fan_out, coalesce(s.total, 0) AS amount_sent,
    coalesce(r.n, 0) AS n_received, coalesce(r.fan, 0) AS fan_in, coalesce(r.total, 0) AS amount_received
FROM sent s FULL JOIN received r USING (tx_date, party_id)
