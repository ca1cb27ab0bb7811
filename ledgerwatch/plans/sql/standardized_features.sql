WITH cells AS (
    SELECT * FROM (SELECT tx_id, COLUMNS(* EXCLUDE tx_id)::DOUBLE FROM {archive_features})
    UNPIVOT INCLUDE NULLS (x FOR feature IN (COLUMNS(* EXCLUDE tx_id)))
    JOIN (SELECT tx_id, {is_test} AS is_test FROM {distinct_archive}) USING (tx_id)
),
fitted AS (
    SELECT feature, avg(x) AS mean, CASE WHEN min(x) = max(x) THEN 1 ELSE stddev_pop(x) END AS deviation
    FROM cells WHERE NOT is_test GROUP BY ALL
),
scaled AS (
    SELECT tx_id, is_test, feature,
        CASE WHEN abs((x - mean) / deviation) < 1e-9 THEN 0 ELSE (x - mean) / deviation END AS z
    FROM cells LEFT JOIN fitted USING (feature)
)
SELECT * FROM scaled PIVOT (first(z) FOR feature IN (
    'amount', 'log_amount', 'hour', 'is_kyc', 'ps_neft', 'ps_rtgs', 'ps_upi', 'is_round_1000', 'days_dormant',
    'velocity_10m', 'reversal_count', 'det_score'))
