WITH RECURSIVE steps AS (SELECT DISTINCT payer_id, beneficiary_id FROM payments),
reached(node, hops, listed) USING KEY (node) AS (
    SELECT DISTINCT entity_id, 0, entity_id FROM watchlist WHERE entity_id IS NOT NULL
    UNION ALL
    SELECT payer_id, min(hops) + 1, min(listed) FROM reached JOIN steps ON beneficiary_id = node
    WHERE payer_id NOT IN (SELECT node FROM recurring.reached) GROUP BY payer_id
)
SELECT node AS payer_id, hops, listed AS nearest_listed_id FROM reached WHERE node IN (SELECT payer_id FROM steps)
