WITH considered AS {distinct_payments},
numbered AS (SELECT *, row_number() OVER (ORDER BY ts, tx_id) AS row_no FROM {rule_verdicts})
SELECT row_no, (row_no + 49) // 50 AS page_no, tx_id, ts, payer_id, score, flag, rules,
    [hit.weight FOR hit IN hits] AS rule_scores,
    [CASE hit.name
        WHEN 'high_value' THEN 'amount >= 100000.0'
        WHEN 'non_kyc_large' THEN 'non-KYC amount >= 10000.0'
        WHEN 'rtgs_small' THEN 'RTGS used for unusually small amount'
        WHEN 'sanctions' THEN 'sanctions/pep_hit'
        WHEN 'velocity' THEN n_recent || ' txs in 10m'
        WHEN 'structuring' THEN n_small || ' small txs to ' || beneficiary_id || ' in 24h'
        WHEN 'dormant_spike' THEN 'dormant ' || idle_days::BIGINT || ' days then spike'
        WHEN 'time_of_day' THEN 'tx at unusual hour ' || hour(ts)
        WHEN 'round_number' THEN 'round-number pattern multiple of 1000'
        WHEN 'reversal_loop' THEN n_reversed || ' reversals in recent history'
     END FOR hit IN hits] AS reasons
FROM numbered
