SELECT tx_id, {address_ok} AS device_ok, status AS old_status,
    CASE WHEN status = 'reversed' THEN 'reversed' WHEN NOT device_ok THEN 'blocked'
         WHEN status = 'initiated' THEN 'completed' ELSE status END AS new_status
FROM {distinct_payments}
