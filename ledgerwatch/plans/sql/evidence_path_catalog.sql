SELECT rule_name, path, value_type, count(*) AS n_values, count(DISTINCT tx_id) AS n_records,
    count(DISTINCT number_value) + count(DISTINCT text_value) + count(DISTINCT boolean_value) AS n_distinct,
    min(number_value) AS min_number, max(number_value) AS max_number
FROM {evidence_at_any_position} GROUP BY ALL
