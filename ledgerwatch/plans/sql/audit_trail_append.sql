SELECT ts::DATE AS tx_date, count(*) AS n_records,
    count(*) FILTER (ts < TIMESTAMP '2025-01-20 12:00:00') AS n_first_run,
    count(*) FILTER (ts >= TIMESTAMP '2025-01-20 12:00:00') AS n_second_run,
    sum(coalesce(len(reasons), 0))::BIGINT AS n_reasons, sum(coalesce(score, 0))::BIGINT AS score_sum,
    min(ts) AS first_ts, max(ts) AS last_ts
FROM {distinct_archive} GROUP BY ALL
