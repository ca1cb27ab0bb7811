WITH learned AS (
    SELECT coalesce(list_sort(list(DISTINCT coalesce(payment_system, 'UPI'))), []) AS rails FROM audit_archive
)
SELECT tx_id, rail, (list_position(rails, rail) - 1)::INT AS rail_index,
    [(known = rail)::INT FOR known IN rails] AS one_hot
FROM (SELECT DISTINCT tx_id, coalesce(payment_system, 'UPI') AS rail FROM payments), learned
