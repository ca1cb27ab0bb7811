SELECT *, n_payments / sum(n_payments) OVER (PARTITION BY split) AS share FROM (
    SELECT split, coalesce(label, 'Normal') AS label, count(*) AS n_payments
    FROM {temporal_split} LEFT JOIN {stream_latest_flags} USING (tx_id) GROUP BY ALL
)
