-- Each arrival moves the queue's front up to the first entry that is recent enough for it, and the front never returns.
WITH considered AS {distinct_payments},
arrivals AS (
    SELECT tx_id, payer_id, ts, n_recent, row_number() OVER (PARTITION BY payer_id ORDER BY received_at, tx_id) AS place
    FROM {history_counts}
),
fronts AS (
    SELECT p.*, min(h.place) AS front
    FROM arrivals p JOIN arrivals h ON h.payer_id = p.payer_id AND h.ts >= p.ts - INTERVAL 10 MINUTE
    GROUP BY ALL
)
SELECT tx_id, payer_id, place + 1 - max(front) OVER (PARTITION BY payer_id ORDER BY place) AS arrival_count,
    n_recent AS event_count, CASE WHEN n_recent >= 5 THEN 'missed' ELSE 'spurious' END AS outcome
FROM fronts QUALIFY (arrival_count >= 5) <> (event_count >= 5)
