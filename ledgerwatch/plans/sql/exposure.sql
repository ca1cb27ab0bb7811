-- Each row of the table "considered" with its payer's last 30 days.
SELECT p.tx_id, p.payer_id, p.ts, count(*) AS n_30d, sum(h.amount) AS amount_30d, max(h.amount) AS max_30d
FROM considered p JOIN considered h
    ON h.payer_id = p.payer_id AND h.ts BETWEEN p.ts - INTERVAL 720 HOUR AND p.ts
    AND (h.ts < p.ts OR h.tx_id <= p.tx_id)
GROUP BY ALL
