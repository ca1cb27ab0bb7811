-- Each row of the table "considered" with the counts over its payer's history.
SELECT p.*,
    (SELECT count(*) FROM considered h
     WHERE h.payer_id = p.payer_id AND h.ts BETWEEN p.ts - INTERVAL 10 MINUTE AND p.ts
       AND (h.ts < p.ts OR h.tx_id <= p.tx_id)) AS n_recent,
    (SELECT count(*) FROM considered h
     WHERE h.payer_id = p.payer_id AND h.beneficiary_id = p.beneficiary_id AND h.amount <= 20000
       AND h.ts BETWEEN p.ts - INTERVAL 24 HOUR AND p.ts AND (h.ts < p.ts OR h.tx_id <= p.tx_id)) AS n_small,
    count(*) FILTER (status = 'reversed') OVER (payer ROWS 19 PRECEDING) AS n_reversed,
    count(*) FILTER (lower(status) = 'reversed') OVER (payer ROWS UNBOUNDED PRECEDING) AS all_reversals
FROM considered p
WINDOW payer AS (PARTITION BY payer_id ORDER BY ts, tx_id)
