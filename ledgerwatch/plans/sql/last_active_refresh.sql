WITH activity AS (SELECT payer_id, max(ts) AS latest FROM payments WHERE status = 'completed' GROUP BY ALL)
SELECT coalesce(p.customer_id, payer_id) AS customer_id, p.last_active AS old_last_active,
    greatest(p.last_active, latest) AS last_active,
    CASE WHEN p.customer_id IS NULL THEN 'inserted'
         WHEN greatest(p.last_active, latest) IS DISTINCT FROM p.last_active THEN 'updated'
         ELSE 'unchanged' END AS outcome
FROM payer_profiles p FULL JOIN activity ON p.customer_id = payer_id
