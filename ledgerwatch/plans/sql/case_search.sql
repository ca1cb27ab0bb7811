WITH searches(search_no, fragment) AS (VALUES (1, 'tx0001000001'), (2, 'c000000102'), (3, '105'), (4, ''))
SELECT search_no, tx_id, payer_id, combined_score, final_flag
FROM {blended_risk} JOIN {distinct_archive} USING (tx_id)
JOIN searches ON contains(lower(tx_id), fragment) OR contains(lower(payer_id), fragment)
WHERE combined_score >= 0.3
