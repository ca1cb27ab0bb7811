WITH spaced AS (
    SELECT tx_id, payer_id, ts, lag(ts) OVER payer AS previous, row_number() OVER payer AS place
    FROM {distinct_payments} WINDOW payer AS (PARTITION BY payer_id ORDER BY ts, tx_id)
)
SELECT p.tx_id, p.payer_id, p.ts, p.place - back.place + 1 AS n_in_day, back.place - 1 AS n_earlier
FROM spaced back JOIN spaced p USING (payer_id)
WHERE back.ts >= back.previous + INTERVAL 14 DAY AND p.place >= back.place + 2 AND p.ts <= back.ts + INTERVAL 1 DAY
