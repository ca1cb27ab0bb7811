SELECT tx_id, model_name, prob_str AS ml_prob_str,
    CASE WHEN prob_str >= threshold THEN 'STR_review' ELSE {likeliest_class} END AS ml_pred_by_threshold,
    coalesce(score, 0)::DOUBLE AS det_score
FROM (SELECT DISTINCT * FROM model_scores) JOIN {best_threshold_model} USING (model_name)
LEFT JOIN {distinct_archive} USING (tx_id) WHERE chosen
