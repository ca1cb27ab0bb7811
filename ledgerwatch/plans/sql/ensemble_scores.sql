WITH scores AS (SELECT DISTINCT * FROM model_scores WHERE model_name = 'boosted'),
span AS (SELECT min(anomaly_raw) AS low, max(anomaly_raw) AS high FROM scores)
SELECT tx_id, prob_str AS model_prob, coalesce((anomaly_raw - low) / (high - low + 1e-12), 0) AS anom_score,
    round(0.6 * prob_str + 0.4 * anom_score, 12) AS ensemble_prob,
    CASE WHEN ensemble_prob >= 0.55 THEN 'STR_review' WHEN ensemble_prob >= 0.35 THEN 'Suspicious'
         ELSE 'Normal' END AS ensemble_pred
FROM scores, span
