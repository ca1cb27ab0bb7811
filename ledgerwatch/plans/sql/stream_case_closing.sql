WITH considered AS {punctual_payments}
SELECT *, last_ts + INTERVAL 25 HOUR AS closes_at, closes_at < (SELECT max(received_at) FROM considered) AS is_closed
FROM {alert_cases}
