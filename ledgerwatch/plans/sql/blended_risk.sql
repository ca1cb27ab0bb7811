SELECT tx_id, coalesce(prob_str, 0) AS ml_prob_str, {label_of_probability} AS ml_label,
    coalesce(score, 0) / 200 AS norm_det, round(0.6 * norm_det + 0.4 * ml_prob_str, 12) AS combined_score,
    CASE WHEN ml_prob_str >= 0.65 OR combined_score >= 0.75 THEN 'STR'
         WHEN ml_prob_str >= 0.4 OR combined_score >= 0.5 THEN 'High-Risk'
         WHEN combined_score >= 0.3 THEN 'Medium' ELSE 'Low' END AS final_flag
FROM {distinct_archive} LEFT JOIN (SELECT DISTINCT * FROM model_scores WHERE model_name = 'forest') USING (tx_id)
