"""Case management jobs for analysts and investigators: case lists, searches, case files and draft notes."""

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, array_compact, col, explode, expr, when

from ledgerwatch import narratives, reports, schemas, triage
from ledgerwatch.functions.times import MICROS_PER_DAY, epoch_micros
from ledgerwatch.functions.verdicts import STR
from ledgerwatch.ml.attribution import with_contributions
from ledgerwatch.ml.features import build_features
from ledgerwatch.ml.labels import get_latest_reviews
from ledgerwatch.ml.model import ModelKind
from ledgerwatch.operators.history import with_exposure
from ledgerwatch.operators.joins import lookup
from ledgerwatch.plans import archive
from ledgerwatch.plans.rule_runs import rule_engine_audit
from ledgerwatch.plans.saved_models import load_saved_model
from ledgerwatch.plans.scoring import explain_top_risks
from ledgerwatch.sources import outputs
from ledgerwatch.sources.outputs import Outputs
from ledgerwatch.sources.scratch import materialize
from ledgerwatch.sources.tables import Tables

AUDIT_PAGE_ROWS, EXPLANATION_PAGE_ROWS = 50, 20

_EXAMPLE_SEARCHES = (" tx0001000001 ", "C000000102", "105", " ")


def _load_cases(
    spark: SparkSession, data_dir: str, scores_dir: str | None
) -> triage.Cases:
    score_outputs = Outputs(spark, scores_dir)
    display_cols = ("ts", "payer_id", "risk_tier")
    if scores_dir is None:
        blended = archive.compute_blended_scores(Tables(spark, data_dir), *display_cols)
        score_outputs.write(
            outputs.COMBINED_RISK,
            blended.select("tx_id", *display_cols, "combined_score", "final_flag"),
        )
    return triage.Cases.open(score_outputs)


def triage_case_list(
    spark: SparkSession,
    data_dir: str,
    scores_dir: str | None = None,
    flags: Sequence[str] | None = None,
    min_score: float = triage.DEFAULT_MIN_SCORE,
    search: str = "",
) -> DataFrame:
    """Return the initial triage view: the first 200 cases matching the filters, with the total match count.

    Cases are read from the scoring job outputs in ``scores_dir``. If it is omitted, blended scores are computed from
    the archive first.
    """
    page = triage.get_first_page(
        _load_cases(spark, data_dir, scores_dir).matching(flags, min_score, search)
    )
    return page.withColumnsRenamed({"score": "combined_score", "flag": "final_flag"})


def triage_score_histogram(
    spark: SparkSession,
    data_dir: str,
    scores_dir: str | None = None,
    flags: Sequence[str] | None = None,
    min_score: float = triage.DEFAULT_MIN_SCORE,
    search: str = "",
) -> DataFrame:
    """Compute the score histogram shown beside the case list, over all cases matching the same filters."""
    matches = _load_cases(spark, data_dir, scores_dir).matching(
        flags, min_score, search
    )
    return reports.compute_histogram(matches, "score", "flag")


def case_search(
    spark: SparkSession,
    data_dir: str,
    searches: Sequence[str] = _EXAMPLE_SEARCHES,
    min_score: float = triage.DEFAULT_MIN_SCORE,
) -> DataFrame:
    """Search scored cases by case-insensitive substring of the payment or payer ID. All searches run in one pass."""
    cases = archive.compute_blended_scores(Tables(spark, data_dir), "payer_id").filter(
        col("combined_score") >= min_score
    )
    match_exprs = [
        when(triage.matches_search(text), number)
        for number, text in enumerate(searches, start=1)
    ]
    search_no = explode(array_compact(array(*match_exprs).cast("array<int>"))).alias(
        "search_no"
    )
    return cases.select(search_no, "tx_id", "payer_id", "combined_score", "final_flag")


def audit_history_pages(
    spark: SparkSession,
    data_dir: str,
    run_dir: str | None = None,
    page_no: int | None = None,
) -> DataFrame:
    """Paginate the rule engine's stored audit trail, oldest first, with the reason for each triggered rule.

    The trail is read from ``run_dir``; if omitted, the engine is run first. ``page_no`` selects one page of 50 rows.
    """
    run_outputs = Outputs(spark, run_dir)
    if run_dir is None:
        rule_engine_audit(spark, data_dir, run_outputs.folder.path)
    rule_exprs = [
        f"rules_triggered.{field}"
        for field in ("name AS rules", "score AS rule_scores", "reason AS reasons")
    ]
    records = triage.read_output_or_empty(
        run_outputs, outputs.RULE_AUDIT, schemas.RULE_AUDIT
    )
    audit_trail = records.selectExpr(
        "tx_id", "ts", "payer_id", "score", "flag", *rule_exprs
    )
    return triage.paginate(
        audit_trail, [epoch_micros("ts"), col("tx_id")], AUDIT_PAGE_ROWS, page_no
    )


def explanation_pages(
    spark: SparkSession,
    data_dir: str,
    run_dir: str | None = None,
    page_no: int | None = None,
) -> DataFrame:
    """Paginate stored explanations in descending order of mean absolute SHAP value.

    They are read from ``run_dir``; if omitted, the archive's top risks are explained first. Each page has 20 rows.
    """
    run_outputs = Outputs(spark, run_dir)
    if run_dir is None:
        explain_top_risks(spark, data_dir, run_outputs.folder.path)
    explanations = triage.read_output_or_empty(
        run_outputs, outputs.EXPLANATIONS, schemas.EXPLANATIONS
    )
    return triage.paginate(
        explanations,
        [0 - col("mean_abs_shap"), col("tx_id")],
        EXPLANATION_PAGE_ROWS,
        page_no,
    )


def payment_lookup(
    spark: SparkSession,
    data_dir: str,
    tx_ids: Sequence[str] | None = None,
    final_flags: Sequence[str] | None = None,
    risk_tiers: Sequence[str] | None = None,
) -> DataFrame:
    """Look up archived payments by ID, final flag or risk tier, with their rule hits, model signals and reviews.

    Payments must match all supplied filters. Only matching payments are explained, using their payers' histories.
    """
    tables = Tables(spark, data_dir)
    columns = ("payer_id", "ts", "risk_tier")
    selected = archive.compute_blended_scores(tables, *columns, "reasons")
    records = tables.read("audit_archive")
    filters = {"tx_id": tx_ids, "final_flag": final_flags, "risk_tier": risk_tiers}
    if predicates := [
        col(name).isin(list(values))
        for name, values in filters.items()
        if values is not None
    ]:
        selected = materialize(selected.filter(reduce(and_, predicates)))
        records = materialize(
            lookup(
                records, selected.select("payer_id").distinct(), "payer_id", "left_semi"
            )
        )
    selected_features = selected.join(build_features(records).drop("ts"), "tx_id")

    forest_scores = archive.read_logged_scores(
        tables, archive.BLEND_MODEL, "prob_str"
    ).withColumnRenamed("prob_str", "prob_forest")
    review_history = expr(
        "sort_array(collect_list(struct(flag_id, nvl(flag, 'none') AS flag))).flag AS verdicts"
    )
    signal_cols = (
        "combined_score",
        "final_flag",
        "prob_forest",
        "model_prob AS prob_boosted",
        "ensemble_prob",
    )
    explanation_cols = (
        "ensemble_pred",
        "top_feature",
        "nvl(verdicts, array()) AS review_history",
    )
    return (
        with_contributions(
            selected_features, load_saved_model(tables, ModelKind.BOOSTED)
        )
        .join(forest_scores, "tx_id", "left")
        .join(archive.compute_ensemble_scores(tables), "tx_id", "left")
        .join(
            tables.read("review_flags").groupBy("tx_id").agg(review_history),
            "tx_id",
            "left",
        )
        .selectExpr(
            "tx_id", *columns, "score", "reasons", *signal_cols, *explanation_cols
        )
    )


def _get_escalated_payments(tables: Tables) -> DataFrame:
    columns = (
        "ts",
        "payer_id",
        "beneficiary_id",
        "amount",
        "payment_system",
        "reasons",
    )
    return archive.compute_blended_scores(tables, *columns).filter(
        col("final_flag") == STR
    )


def _build_case_files(
    tables: Tables,
    escalated: DataFrame,
    ensemble_scores: DataFrame,
    explanations: DataFrame,
) -> DataFrame:
    exposure = with_exposure(
        tables.read("audit_archive", "tx_id", "payer_id", "ts", "amount"),
        30 * MICROS_PER_DAY,
    )
    case_files = (
        escalated.join(
            exposure.selectExpr(
                "tx_id", "n_in_span AS n_30d", "amount_in_span AS amount_30d"
            ),
            "tx_id",
        )
        .join(ensemble_scores.select("tx_id", "ensemble_prob"), "tx_id", "left")
        .join(explanations.select("tx_id", "top_feature"), "tx_id", "left")
        .join(get_latest_reviews(tables.read("review_flags")), "tx_id", "left")
    )
    return lookup(case_files, tables.payers("customer_name"), "payer_id")


def case_drilldown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a case file per escalated payment: reasons, model signals, latest review and 30-day payer exposure."""
    tables = Tables(spark, data_dir)
    ensemble_scores = archive.compute_ensemble_scores(tables)
    explanations = archive.compute_top_risk_contributions(
        tables, load_saved_model(tables, ModelKind.BOOSTED), ensemble_scores
    )
    case_files = _build_case_files(
        tables, _get_escalated_payments(tables), ensemble_scores, explanations
    )
    signal_cols = (
        "reasons",
        "combined_score",
        "ensemble_prob",
        "top_feature",
        "review_flag",
    )
    return case_files.select(
        "tx_id", "payer_id", "customer_name", *signal_cols, "n_30d", "amount_30d"
    )


def case_narrative_drafts(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Draft a case note for every escalated payment: key signals, interpretation and recommended actions."""
    tables = Tables(spark, data_dir)
    escalated = materialize(_get_escalated_payments(tables))
    features = build_features(tables.read("audit_archive")).join(
        escalated, "tx_id", "left_semi"
    )
    explanations = with_contributions(
        features, load_saved_model(tables, ModelKind.BOOSTED)
    )
    notes = narratives.draft_case_notes(
        _build_case_files(
            tables, escalated, archive.compute_ensemble_scores(tables), explanations
        )
    )
    return Outputs(spark, out_dir).publish("case_notes.jsonl", notes)
