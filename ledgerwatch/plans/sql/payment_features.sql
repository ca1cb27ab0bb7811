WITH considered AS {distinct_payments}, facts AS {payment_facts}
SELECT * FROM {feature_values}
