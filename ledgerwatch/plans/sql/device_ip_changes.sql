WITH p AS {distinct_payments},
shared AS (SELECT device_id, count(DISTINCT payer_id) > 1 AS is_shared FROM p GROUP BY ALL),
switches AS (
    SELECT tx_id, device_id <> lag(device_id) OVER payer AND ip <> lag(ip) OVER payer AS switched
    FROM p WHERE device_id IS NOT NULL AND ip IS NOT NULL WINDOW payer AS (PARTITION BY payer_id ORDER BY ts, tx_id)
)
SELECT payer_id, count(*) AS n_payments, count(DISTINCT device_id) AS n_devices, count(DISTINCT ip) AS n_ips,
    count(DISTINCT device_id) FILTER (is_shared) AS n_shared_devices, count(*) FILTER (switched) AS n_switches
FROM p LEFT JOIN shared USING (device_id) LEFT JOIN switches USING (tx_id) GROUP BY ALL
