SELECT payer_id, ts::DATE AS tx_date, count(*) AS n_payments, sum(amount) AS total_amount,
    count(DISTINCT beneficiary_id) AS n_beneficiaries, min(ts) AS first_ts, max(ts) AS last_ts
FROM {distinct_payments} WHERE payment_system = 'UPI' AND amount >= 90000 AND amount < 100000
GROUP BY ALL HAVING count(*) >= 2
