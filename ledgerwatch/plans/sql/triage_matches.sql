-- The cases that pass the analyst's default filters.
WITH cases AS (SELECT * FROM {blended_risk} JOIN {distinct_archive} USING (tx_id))
SELECT tx_id, ts, payer_id, risk_tier, combined_score, final_flag FROM cases
WHERE combined_score >= 0.3 AND final_flag IN (SELECT DISTINCT final_flag FROM cases ORDER BY final_flag LIMIT 2)
