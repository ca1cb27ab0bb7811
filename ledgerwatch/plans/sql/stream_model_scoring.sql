WITH considered AS {punctual_payments}, facts AS {payment_facts}, features AS {feature_values}
SELECT tx_id, velocity_10m, reversal_count, prob_str, ml_label FROM {forest_predictions} JOIN features USING (tx_id)
