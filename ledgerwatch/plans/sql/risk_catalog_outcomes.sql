WITH source AS (
    SELECT coalesce(max(model_name), 'none') AS prediction_source FROM model_scores WHERE model_name IN ('forest', 'boosted')
), predictions AS (SELECT DISTINCT tx_id, prob_str FROM model_scores JOIN source ON model_name = prediction_source)
SELECT tx_id, (SELECT * FROM source) AS prediction_source, label, label_source, coalesce(prob_str, 0) AS ml_prob_str,
    round(0.6 * (coalesce(score, 0) / 200) + 0.4 * ml_prob_str, 12) AS combined_score,
    CASE WHEN ml_prob_str >= 0.65 OR combined_score >= 0.75 THEN 'STR'
         WHEN ml_prob_str >= 0.4 OR combined_score >= 0.5 THEN 'High-Risk'
         WHEN combined_score >= 0.3 THEN 'Medium' ELSE 'Low' END AS final_flag,
    CASE WHEN label_source = 'audit' THEN 'unreviewed'
         WHEN final_flag = 'STR' AND label = 'STR_review' THEN 'confirmed' WHEN final_flag = 'STR' THEN 'false_alarm'
         WHEN label = 'STR_review' THEN 'missed' ELSE 'cleared' END AS outcome
FROM {distinct_archive} JOIN {training_labels} USING (tx_id) LEFT JOIN predictions USING (tx_id)
