WITH sized AS (SELECT *, count(*) OVER (PARTITION BY label) AS size FROM {training_rows}),
minority AS (SELECT * FROM sized WHERE size < (SELECT max(size) FROM sized)),
pairs AS (
    SELECT a.tx_id, label, b.tx_id AS neighbour_tx_id, round(list_distance(a.features, b.features), 6) AS distance
    FROM minority a JOIN minority b USING (label) WHERE a.tx_id <> b.tx_id
)
SELECT tx_id, label, row_number() OVER (PARTITION BY tx_id ORDER BY distance, neighbour_tx_id)::INT AS neighbour_rank,
    neighbour_tx_id, distance
FROM pairs QUALIFY neighbour_rank <= 5
