WITH features AS {payment_features}
SELECT * FROM {forest_predictions}
