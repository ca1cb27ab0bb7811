SELECT tx_id, payer_id, beneficiary_id, bool_or(entity_id = payer_id) AS payer_listed,
    bool_or(entity_id IS NOT DISTINCT FROM beneficiary_id) AS beneficiary_listed,
    list_sort(list_distinct(list(list_type))) AS list_types
FROM {distinct_payments} JOIN watchlist ON entity_id IN (payer_id, beneficiary_id)
GROUP BY ALL
