-- The archive's complete training rows, with their features as one list.
SELECT tx_id, label, [amount, log_amount, hour, is_kyc, ps_neft, ps_rtgs, ps_upi, is_round_1000, days_dormant,
                      velocity_10m, reversal_count, det_score] AS features
FROM {archive_features}
JOIN {training_labels} USING (tx_id)
JOIN (SELECT tx_id, {is_test} AS is_test FROM {distinct_archive}) USING (tx_id)
WHERE NOT is_test AND log_amount IS NOT NULL
