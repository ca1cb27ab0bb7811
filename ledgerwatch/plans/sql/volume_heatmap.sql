SELECT tx_date, list(n ORDER BY clock_hour) AS hour_counts, sum(n)::BIGINT AS n_payments FROM (
    SELECT ts::DATE AS tx_date, clock_hour, count(*) FILTER (hour(ts) = clock_hour) AS n
    FROM {distinct_payments}, range(24) AS hours(clock_hour) GROUP BY ALL
) GROUP BY tx_date
