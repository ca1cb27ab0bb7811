-- The payments that were received at most an hour after they were made.
SELECT * FROM {distinct_payments} WHERE received_at <= ts + INTERVAL 1 HOUR
