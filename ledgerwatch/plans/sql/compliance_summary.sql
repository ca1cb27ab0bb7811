WITH verdicts AS (
    SELECT 'rule_flag' AS layer, coalesce(flag, 'none') AS verdict FROM {distinct_archive}
    UNION ALL SELECT 'final_flag', final_flag FROM {blended_risk}
    UNION ALL SELECT 'ml_pred_by_threshold', ml_pred_by_threshold FROM {thresholded_predictions}
    UNION ALL SELECT 'ensemble_pred', ensemble_pred FROM {ensemble_scores}
)
SELECT layer, verdict, count(*) AS n_payments, (sum(count(*)) OVER (PARTITION BY layer))::BIGINT AS n_layer,
    n_payments / n_layer AS share
FROM verdicts GROUP BY layer, verdict
