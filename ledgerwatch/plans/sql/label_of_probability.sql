-- The label that the column "prob_str" earns; null for null.
CASE WHEN round(prob_str, 12) >= 0.65 THEN 'STR_review' WHEN round(prob_str, 12) >= 0.4 THEN 'Suspicious'
     WHEN prob_str IS NOT NULL THEN 'Normal' END
