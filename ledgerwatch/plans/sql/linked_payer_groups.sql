WITH RECURSIVE used AS (SELECT DISTINCT payer_id, device_id FROM payments),
links AS (
    SELECT DISTINCT a.payer_id AS one, b.payer_id AS other FROM used a JOIN used b USING (device_id)
    WHERE device_id <> ''
),
reached(payer_id, member) AS (
    SELECT payer_id, payer_id FROM used
    UNION SELECT payer_id, other FROM reached JOIN links ON one = member
)
SELECT payer_id, min(member) AS group_id, count(*) AS group_size,
    count(*) FILTER (member IN (SELECT entity_id FROM watchlist)) AS n_listed
FROM reached GROUP BY payer_id
