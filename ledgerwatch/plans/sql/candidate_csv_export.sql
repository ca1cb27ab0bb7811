SELECT nullif(tx_id, '') AS tx_id, ts, nullif(payer_id, '') AS payer_id, nullif(beneficiary_id, '') AS beneficiary_id,
    amount, flag, score,
    CASE WHEN reasons IS NOT NULL THEN
        concat('[', list_aggregate(['''' || reason || '''' FOR reason IN reasons], 'string_agg', ', '), ']')
    END AS reasons_text
FROM {distinct_archive} WHERE flag IN ('Medium', 'High-Risk', 'STR')
