"""Evaluate logged model scores and rule hits against review verdicts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import explode, expr

from ledgerwatch.functions.verdicts import STR
from ledgerwatch.ml import metrics
from ledgerwatch.ml.labels import get_latest_reviews
from ledgerwatch.plans.archive import (
    ENSEMBLE_MODEL,
    get_labelled_scores,
    read_logged_scores,
)
from ledgerwatch.sources.tables import Tables


def confusion_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's confusion matrix over the three classes."""
    return metrics.confusion_matrix(get_labelled_scores(Tables(spark, data_dir)))


def class_metrics_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each model's per-class precision, recall, F1 and support, plus averages and overall accuracy."""
    return metrics.class_report(confusion_counts(spark, data_dir))


def pr_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's full precision-recall curve for the STR_review class."""
    return metrics.precision_recall_curve(get_labelled_scores(Tables(spark, data_dir)))


def best_threshold_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the threshold that maximizes each model's F1 for the STR_review class, and select the best model."""
    return metrics.best_thresholds(pr_curve(spark, data_dir))


def roc_auc_by_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's exact one-vs-rest ROC AUC per class, and the macro average."""
    return metrics.roc_auc(get_labelled_scores(Tables(spark, data_dir)))


def class_probability_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each model's mean class probabilities with the true class distribution, and select the risk class."""
    return metrics.probability_profile(get_labelled_scores(Tables(spark, data_dir)))


def rule_review_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the review confirmation rate and mean predicted STR probability for each reason in the archive."""
    tables = Tables(spark, data_dir)
    reasons = tables.read("audit_archive").selectExpr(
        "tx_id", "array_distinct(array_compact(reasons)) AS reasons"
    )
    return (
        reasons.filter("size(reasons) > 0")
        .dropDuplicates(["tx_id"])
        .join(get_latest_reviews(tables.read("review_flags")), "tx_id", "left")
        .join(read_logged_scores(tables, ENSEMBLE_MODEL, "prob_str"), "tx_id", "left")
        .withColumn("reason", explode("reasons"))
        .groupBy("reason")
        .agg(
            expr("count(*) AS n_payments"),
            expr("count(reviewed) AS n_reviewed"),
            expr(f"count_if(review_flag = '{STR}') AS n_confirmed"),
            expr(
                f"try_divide(count_if(review_flag = '{STR}'), count(reviewed)) AS confirm_rate"
            ),
            expr("count_if(size(reasons) = 1) AS n_sole"),
            expr("avg(prob_str) AS mean_prob_str"),
        )
    )
