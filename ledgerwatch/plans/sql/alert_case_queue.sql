WITH considered AS {distinct_payments}
SELECT *, row_number() OVER (ORDER BY max_score DESC, n_alerts DESC, case_id) AS priority FROM {alert_cases}
