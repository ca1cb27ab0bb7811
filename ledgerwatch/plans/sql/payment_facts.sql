-- Each row of the table "considered" with its history, its payer's profile and the watchlist test.
SELECT h.*, kyc_verified, risk_tier, last_active,
    floor((epoch_us(ts) - epoch_us(last_active)) / 86400e6) AS idle_days,
    payer_id IN (SELECT entity_id FROM watchlist) OR beneficiary_id IN (SELECT entity_id FROM watchlist) AS sanctioned
FROM {history_counts} h LEFT JOIN payer_profiles ON customer_id = payer_id
