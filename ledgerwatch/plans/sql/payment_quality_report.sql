WITH counts AS (
    SELECT count(*) AS n_checked,
        count(*) FILTER (customer_id IS NULL) AS unknown_payer,
        count(*) FILTER (customer_id IS NOT NULL AND kyc_verified IS NULL) AS unknown_kyc,
        count(*) FILTER (last_active > ts) AS last_active_after_payment,
        count(*) FILTER (beneficiary_id IS NULL OR beneficiary_id = '') AS missing_beneficiary,
        count(*) FILTER (amount IS NULL) AS missing_amount,
        count(*) FILTER (amount <= 0) AS non_positive_amount,
        count(*) FILTER ((payment_system IN ('UPI', 'NEFT', 'RTGS')) IS NOT TRUE) AS unknown_rail,
        count(*) FILTER ((status IN ('initiated', 'completed', 'blocked', 'reversed')) IS NOT TRUE) AS unknown_status,
        count(*) FILTER (received_at > ts + INTERVAL 1 HOUR) AS late_arrival
    FROM {distinct_payments} LEFT JOIN payer_profiles ON customer_id = payer_id
)
SELECT check_name, n_checked, n_failed
FROM (UNPIVOT counts ON COLUMNS(* EXCLUDE n_checked) INTO NAME check_name VALUE n_failed)
UNION ALL SELECT 'repeated_row', count(*), count(*) - count(DISTINCT tx_id) FROM payments
