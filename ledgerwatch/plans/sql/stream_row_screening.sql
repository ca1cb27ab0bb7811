WITH considered AS {distinct_payments},
without_history AS (
    SELECT tx_id, [hit FOR hit IN hits IF hit.name NOT IN ('velocity', 'structuring', 'reversal_loop')] AS hits
    FROM {rule_verdicts}
)
SELECT tx_id, score, {flag_of_score} AS flag, [hit.name FOR hit IN hits] AS rules
FROM (SELECT *, list_sum([hit.weight FOR hit IN hits])::INT AS score FROM without_history) WHERE score >= 40
