WITH arrivals AS (
    SELECT *, row_number() OVER (PARTITION BY payer_id ORDER BY received_at, tx_id) AS place FROM {distinct_payments}
),
entries AS (
    SELECT *, (SELECT min(later.place) FROM arrivals later
               WHERE later.payer_id = e.payer_id AND later.place > e.place AND later.ts > e.ts + INTERVAL 24 HOUR
              ) AS removed_at
    FROM arrivals e WHERE amount <= 20000
)
SELECT a.tx_id, payer_id, beneficiary_id, a.ts, count(*) AS n_small
FROM arrivals a JOIN entries e USING (payer_id, beneficiary_id)
WHERE e.place <= a.place AND (e.removed_at IS NULL OR e.removed_at > a.place)
GROUP BY ALL HAVING count(*) >= 6
