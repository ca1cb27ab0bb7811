SELECT flag, bin_no, bin_no / 30 AS bin_low, (bin_no + 1) / 30 AS bin_high, count(*) AS n_payments
FROM (SELECT final_flag AS flag, least(floor(round(30 * combined_score, 9)), 29)::INT AS bin_no FROM {triage_matches})
GROUP BY flag, bin_no
