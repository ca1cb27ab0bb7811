WITH considered AS {distinct_archive}, facts AS (SELECT *, NULL::TIMESTAMP AS last_active FROM {history_counts})
SELECT f.*, coalesce(score, 0)::DOUBLE AS det_score FROM {feature_values} f JOIN considered USING (tx_id)
