"""Cases as session windows over an alert stream. Each case is written once, on closing, then evicted from state.

Alerts arrive through a dedicated feed. Every batch also includes a *heartbeat*: a row with a null payer that carries
the event time up to which payments have been scored. It advances the watermark, so cases close even without new alerts.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, session_window, timestamp_micros

from ledgerwatch.functions.times import (
    ALLOWED_DELAY_MICROS,
    MICROS_PER_DAY,
    epoch_micros,
)
from ledgerwatch.functions.verdicts import CANDIDATE_FLAGS
from ledgerwatch.rules import RuleEngine
from ledgerwatch.sources.location import Location
from ledgerwatch.sources.scratch import materialize, materialize_and_measure, release
from ledgerwatch.streaming.event_time import Release
from ledgerwatch.streaming.feeds import Feed, StreamJob
from ledgerwatch.streaming.payer_state import END_OF_TIME
from ledgerwatch.streaming.stores import BatchLog

CASE_SCHEMA = """
    case_id string, payer_id string, first_ts timestamp_ntz, last_ts timestamp_ntz, n_alerts bigint,
    total_amount double, max_score int, flag string, rules array<string>, closes_at timestamp_ntz, is_closed boolean"""

_ALERT_FIELDS = ("tx_id", "payer_id", "ts", "amount", "score", "rules")
_ALERT_SCHEMA = """
    tx_id string, payer_id string, ts timestamp_ntz, amount double, score int, rules array<string>, at long"""


class CaseWindows:
    """Sessionizes each payer's alerts into cases, with an inactivity gap of ``gap_micros``.

    A case closes once an on-time payment is received later than its last alert plus the gap and the allowed delay.
    """

    def __init__(
        self,
        stream_session: SparkSession,
        folder: Location,
        engine: RuleEngine,
        gap_micros: int = MICROS_PER_DAY,
    ):
        self.folder = folder
        self.engine = engine
        self.quiet = gap_micros
        self._alerts = Feed(
            Location(stream_session, folder.path) / "alerts", _ALERT_SCHEMA
        )
        self._closed, self._open = (
            BatchLog(folder / f"{status}_cases.parquet")
            for status in ("closed", "open")
        )
        self._last_receipt = folder / "_last_receipt"

    def take(self, batch: Release) -> None:
        """Score a batch of released payments and write its alerts to the feed. Requires a ``received_at`` column."""
        scored = self.engine.judge(batch.facts).select(
            *_ALERT_FIELDS, "flag", "received_at"
        )
        scored, metrics = materialize_and_measure(
            scored, last_receipt=F.max(epoch_micros("received_at"))
        )
        if batch.horizon >= END_OF_TIME:
            # The last payment received is always among those buffered until the end of the stream.
            self._last_receipt.first_text(str(metrics["last_receipt"] or 0))
        alerts = scored.filter(col("flag").isin(*CANDIDATE_FLAGS)).select(
            *_ALERT_FIELDS
        )
        heartbeat = scored.sparkSession.range(
            batch.horizon - 1, batch.horizon, numPartitions=1
        ).toDF("at")
        events = alerts.withColumn("at", epoch_micros("ts")).unionByName(
            heartbeat, allowMissingColumns=True
        )
        self._alerts.deliver(events, batch.number)
        release(scored)

    def job(self) -> StreamJob:
        """Build the streaming job that consumes the alert feed."""
        sessions = (
            self._alerts.stream()
            .withColumn("at", timestamp_micros("at"))
            .withWatermark("at", "0 seconds")
            .groupBy("payer_id", session_window("at", f"{self.quiet} microseconds"))
            .agg(
                expr("min(struct(ts, tx_id)).tx_id AS case_id"),
                *self.engine.case_aggregates(),
            )
        )
        return StreamJob(
            sessions,
            self.folder / "case_checkpoint",
            self._write,
            self.cases,
            output_mode="append",
        )

    def cases(self) -> DataFrame:
        """Return the cases closed so far and, once the stream has ended, those still open."""
        return self._closed.read(CASE_SCHEMA).union(self._open.read(CASE_SCHEMA))

    def _write(self, sessions: DataFrame, batch_id: int) -> None:
        has_ended = self._last_receipt.exists()
        cutoff = int(self._last_receipt.read_text()) if has_ended else END_OF_TIME
        cases = sessions.filter("payer_id IS NOT NULL").select(
            *(
                "case_id",
                "payer_id",
                "first_ts",
                "last_ts",
                "n_alerts",
                "total_amount",
                "max_score",
            ),
            self.engine.flag("max_score").alias("flag"),
            "rules",
            expr(
                f"last_ts + INTERVAL {self.quiet + ALLOWED_DELAY_MICROS} MICROSECONDS AS closes_at"
            ),
        )
        cases = materialize(
            cases.withColumn("is_closed", epoch_micros("closes_at") < cutoff)
        )
        self._closed.append(cases.filter("is_closed"), batch_id)
        if has_ended:
            self._open.append(cases.filter("NOT is_closed"), batch_id)
        release(cases)
