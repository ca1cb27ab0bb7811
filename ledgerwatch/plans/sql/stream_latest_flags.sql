SELECT tx_id, flag_id, flag, flagged_at, {label_of_flag} AS label, count(*) OVER (PARTITION BY tx_id) AS n_verdicts
FROM review_flags QUALIFY flag_id = max(flag_id) OVER (PARTITION BY tx_id)
