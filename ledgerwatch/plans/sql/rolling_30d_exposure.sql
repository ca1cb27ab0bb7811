WITH considered AS {distinct_payments}
SELECT * FROM {exposure}
