WITH considered AS {distinct_payments},
hits AS (SELECT *, unnest(rules) AS rule_name FROM {rule_verdicts}),
bad AS (SELECT * FROM considered LEFT JOIN payer_profiles ON customer_id = payer_id WHERE NOT {address_ok}),
matches AS (
    SELECT tx_id, entity_id, list_type, 'matches.' || (row_number() OVER (PARTITION BY tx_id ORDER BY entry_id) - 1) AS entry
    FROM considered JOIN watchlist ON entity_id = payer_id OR entity_id = beneficiary_id
), scalars AS (
    SELECT tx_id, rule_name,
        CASE rule_name WHEN 'velocity' THEN 'count' WHEN 'structuring' THEN 'count' WHEN 'time_of_day' THEN 'hour'
             WHEN 'dormant_spike' THEN 'days_dormant' WHEN 'reversal_loop' THEN 'rev_count' ELSE 'amount' END AS path,
        CASE rule_name WHEN 'velocity' THEN n_recent WHEN 'structuring' THEN n_small WHEN 'time_of_day' THEN hour(ts)
             WHEN 'dormant_spike' THEN idle_days WHEN 'reversal_loop' THEN n_reversed ELSE amount END AS number_value,
        NULL::VARCHAR AS text_value, NULL::BOOLEAN AS boolean_value
    FROM hits WHERE rule_name <> 'sanctions'
    UNION ALL SELECT tx_id, 'bad_address', 'channel.device_id', NULL, device_id, NULL FROM bad
    UNION ALL SELECT tx_id, 'bad_address', 'channel.ip', NULL, ip, NULL FROM bad
    UNION ALL SELECT tx_id, 'bad_address', 'payer.customer_name', NULL, customer_name, NULL FROM bad
    UNION ALL SELECT tx_id, 'bad_address', 'payer.kyc_verified', NULL, NULL, kyc_verified FROM bad
    UNION ALL SELECT tx_id, 'listed_party', entry || '.entity_id', NULL, entity_id, NULL FROM matches
    UNION ALL SELECT tx_id, 'listed_party', entry || '.list_type', NULL, list_type, NULL FROM matches
)
SELECT tx_id, rule_name, path,
    CASE WHEN number_value IS NOT NULL THEN 'number' WHEN text_value IS NOT NULL THEN 'text'
         WHEN boolean_value IS NOT NULL THEN 'boolean' ELSE 'null' END AS value_type,
    number_value, text_value, boolean_value
FROM scalars
