SELECT tx_id, ts, CASE WHEN {is_test} THEN 'test' ELSE 'train' END AS split FROM {distinct_payments}
