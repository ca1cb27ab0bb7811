"""Explicit schemas for input tables and intermediate files shared between jobs. Schemas are never inferred."""

TABLES = {
    "payments": """
        tx_id string, ts timestamp_ntz, payer_id string, beneficiary_id string, amount double, payment_system string,
        device_id string, ip string, status string, meta string, received_at timestamp_ntz""",
    "payment_history": """
        payment_id bigint, ts timestamp_ntz, payer_id string, beneficiary_id string, amount double,
        payment_system string, status string""",
    "payer_profiles": """
        customer_id string, customer_name string, kyc_verified boolean, risk_tier string,
        created_at timestamp_ntz, last_active timestamp_ntz""",
    "watchlist": "entry_id bigint, entity_id string, list_type string",
    "inbox_lines": "line_id bigint, batch_id bigint, file_type string, line_text string",
    "review_flags": "flag_id bigint, tx_id string, flag string, flagged_at timestamp_ntz",
    "audit_archive": """
        tx_id string, ts timestamp_ntz, payer_id string, beneficiary_id string, amount double, payment_system string,
        status string, kyc_verified boolean, risk_tier string, device_ok boolean, ip string, score int,
        reasons array<string>, flag string, model_version string, rule_config_version string""",
    "model_scores": """
        tx_id string, model_name string, prob_normal double, prob_str double, prob_suspicious double,
        anomaly_raw double""",
    "rule_configs": """
        config_version string,
        rule_list array<struct<rule_name string, params array<struct<param string, setting double>>>>,
        str_threshold int, high_risk_threshold int, medium_threshold int""",
    "model_trees": """
        tree_id bigint, model_name string, class_name string,
        nodes array<struct<feature string, threshold double, left_node int, right_node int, cover bigint,
                           outputs array<double>>>""",
}

# Deduplication keys for tables that may contain duplicate records.
RECORD_KEYS = {
    "payments": ("tx_id",),
    "payment_history": ("payment_id",),
    "audit_archive": ("tx_id",),
    "model_scores": ("tx_id", "model_name"),
}

SCREENING_AUDIT = TABLES["audit_archive"] + ", last_active timestamp_ntz"
SCREENING_SUMMARY = SCREENING_AUDIT.replace("reasons array<string>", "reasons string")

RULE_AUDIT = """
    tx_id string, ts timestamp_ntz, payer_id string, beneficiary_id string, amount double, payment_system string,
    status string, kyc_verified boolean, score int, flag string,
    rules_triggered array<struct<name string, score int, reason string, metadata variant>>,
    rule_config_version string, engine_version string"""

ENSEMBLE_SCORES = "tx_id string, model_prob double, anom_score double, ensemble_prob double, ensemble_pred string"

PREDICTIONS = "tx_id string, ml_prob_str double"

EXAMPLES = """
    tx_id string, amount double, log_amount double, hour int, is_kyc int, ps_neft int, ps_rtgs int, ps_upi int,
    is_round_1000 int, days_dormant int, velocity_10m bigint, reversal_count bigint, det_score double,
    engine_flag string, label string, is_test boolean"""

EXPLANATIONS = """
    tx_id string, amount double, log_amount double, hour double, is_kyc double, ps_neft double, ps_rtgs double,
    ps_upi double, is_round_1000 double, days_dormant double, velocity_10m double, reversal_count double,
    det_score double, top_feature string, mean_abs_shap double"""
