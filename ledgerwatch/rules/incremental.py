"""Incremental audit table that inserts new scores and updates changed ones on each run."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count_if, expr

from ledgerwatch.functions.times import timestamp_sql
from ledgerwatch.operators.joins import lookup
from ledgerwatch.rules.engine import RuleEngine
from ledgerwatch.rules.facts import Sanctions
from ledgerwatch.sources.keyed_table import KeyedTable
from ledgerwatch.sources.location import Location
from ledgerwatch.sources.scratch import materialize

_SCHEMA = "tx_id string, first_run int, first_score int, score int, flag string"


class IncrementalAudit:
    """Scores newly received payments and rescores only the affected payers.

    The high-water mark is committed atomically with each run's rows, so rerunning a failed or completed run is
    idempotent. The processed row count is committed too: if late payments arrive below the high-water mark, the next
    run detects the count mismatch and finds them with an anti join on ``tx_id``.
    """

    def __init__(
        self,
        folder: Location,
        engine: RuleEngine,
        profiles: DataFrame | None,
        sanctions: Sanctions,
    ):
        self.table = KeyedTable(folder, _SCHEMA, ["tx_id"])
        self.engine = engine
        self.profiles = profiles
        self.sanctions = sanctions

    def run(self, payments: DataFrame, received_before: datetime | None = None) -> None:
        """Score and upsert unprocessed ``payments``, optionally limited by the ``received_before`` cutoff."""
        progress = self.table.progress()
        watermark = (
            datetime.fromisoformat(progress["read_before"])
            if progress
            else datetime.min
        )
        is_new = expr(f"received_at >= {timestamp_sql(watermark)}")
        max_received_at, n_before_watermark = payments.agg(
            F.max("received_at"), count_if(~is_new)
        ).first()
        has_late_arrivals = n_before_watermark != progress.get("n_read", 0)
        if received_before is None:
            received_before = max(
                (max_received_at or datetime.min) + timedelta(microseconds=1), watermark
            )
        elif received_before < watermark:
            return
        if progress and received_before == watermark and not has_late_arrivals:
            return

        run_id = progress.get("run", 0) + 1
        received_df = payments.filter(f"received_at < {timestamp_sql(received_before)}")
        if not progress:
            df = self._first_rows(received_df)
        elif has_late_arrivals:
            df = self._changes(
                received_df,
                received_df.join(self.table.read(), "tx_id", "left_anti"),
                run_id,
            )
        else:
            df = self._changes(received_df, received_df.filter(is_new), run_id)
        self.table.upsert(
            df,
            {
                "run": run_id,
                "read_before": received_before.isoformat(),
                "n_read": received_df.count(),
            },
        )

    def _first_rows(self, received_df: DataFrame) -> DataFrame:
        scored_df = self.engine.evaluate(
            received_df.drop("received_at"), self.profiles, self.sanctions
        )
        return scored_df.selectExpr(
            "tx_id", "1 AS first_run", "score AS first_score", "score", "flag"
        )

    def _changes(
        self, received_df: DataFrame, unprocessed_df: DataFrame, run_id: int
    ) -> DataFrame:
        affected_payers_df = unprocessed_df.groupBy("payer_id").agg(
            F.min("ts").alias("changed_from")
        )
        history_df = materialize(
            lookup(
                received_df.drop("received_at"), affected_payers_df, "payer_id", "inner"
            )
        )
        existing_df = self.table.read().withColumnsRenamed(
            {"score": "old_score", "flag": "old_flag"}
        )
        return (
            self.engine.evaluate(history_df, self.profiles, self.sanctions)
            .filter("ts >= changed_from")
            .join(existing_df, "tx_id", "left")
            .filter("NOT (score <=> old_score AND flag <=> old_flag)")
            .selectExpr(
                "tx_id",
                f"nvl(first_run, {run_id}) AS first_run",
                "nvl(first_score, score) AS first_score",
                "score",
                "flag",
            )
        )
