"""Analyst triage views over the first available scored output."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, expr, lit, lower, row_number

from ledgerwatch.errors import InvalidInputError
from ledgerwatch.functions.columns import find_first_column, with_default_columns
from ledgerwatch.operators.running import with_position
from ledgerwatch.operators.slices import SliceBoundaries
from ledgerwatch.session import create_empty_df
from ledgerwatch.sources import outputs
from ledgerwatch.sources.outputs import Outputs
from ledgerwatch.sources.scratch import materialize

log = logging.getLogger(__name__)

DEFAULT_MIN_SCORE = 0.3
PAGE_ROWS = 200

# Maximum k for a top-k query, in which every task sends up to k rows to a single task.
MAX_TOP_ROWS = 1_000

# The scored outputs and the candidate flag and score columns, each in order of preference.
SCORE_SOURCES = (outputs.COMBINED_RISK, outputs.ENSEMBLE_SCORES, outputs.PREDICTIONS)
FLAG_COLUMNS = ("final_flag", "ensemble_pred", "ml_pred_by_threshold")
SCORE_COLUMNS = ("combined_score", "ensemble_prob", "ml_prob_str")

_N_DEFAULT_FLAGS = 2


def matches_search(text: str) -> Column:
    """Build a case-insensitive predicate for ``tx_id`` or ``payer_id`` containing the trimmed text.

    Blank text matches every row.
    """
    search_text = text.strip().lower()
    return (
        lower("tx_id").contains(search_text) | lower("payer_id").contains(search_text)
        if search_text
        else lit(True)
    )


@dataclass(frozen=True)
class Cases:
    """Scored payments with the columns ``tx_id``, ``ts``, ``payer_id``, ``risk_tier``, ``score`` and ``flag``."""

    rows: DataFrame
    source: str
    has_score: bool

    @classmethod
    def from_rows(cls, scored: DataFrame, source: str) -> Cases:
        """Build cases from the flag and score columns available in ``scored``. Other missing columns are null.

        The typed columns are materialized, so strings are parsed only once across all views.
        """
        flag_column = find_first_column(scored, FLAG_COLUMNS)
        score_column = find_first_column(scored, SCORE_COLUMNS)
        if flag_column is None:
            raise InvalidInputError(
                f"{source} has none of the flag columns {', '.join(FLAG_COLUMNS)}"
            )
        df = with_default_columns(
            scored, dict.fromkeys(("tx_id", "payer_id", "risk_tier"), "STRING(NULL)")
        ).selectExpr(
            "tx_id",
            f"TRY_CAST({find_first_column(scored, ['ts', 'timestamp']) or 'NULL'} AS TIMESTAMP_NTZ) AS ts",
            "payer_id",
            "risk_tier",
            f"nanvl(TRY_CAST({score_column or 'NULL'} AS DOUBLE), NULL) AS score",
            f"{flag_column} AS flag",
        )
        return cls(materialize(df), source, score_column is not None)

    @classmethod
    def open(cls, out: Outputs) -> Cases:
        """Load cases from the first available output in ``SCORE_SOURCES``."""
        source = out.first_available(SCORE_SOURCES)
        log.info("cases come from %s", source)
        return cls.from_rows(out.read_as_text(source), source)

    def default_flags(self) -> list[str]:
        """Return the flags selected by default: the first two distinct values in code point order."""
        return [
            row.flag
            for row in self.rows.select("flag")
            .dropna()
            .distinct()
            .orderBy("flag")
            .take(_N_DEFAULT_FLAGS)
        ]

    def matching(
        self,
        flags: Sequence[str] | None = None,
        min_score: float = DEFAULT_MIN_SCORE,
        search: str = "",
    ) -> DataFrame:
        """Filter cases by flag, minimum score and search text."""
        df = self.rows.filter(
            col("flag").isin(list(self.default_flags() if flags is None else flags))
        )
        if self.has_score:
            df = df.filter(col("score") >= min_score)
        return df.filter(matches_search(search))


def get_first_page(cases: DataFrame, n_rows: int = PAGE_ROWS) -> DataFrame:
    """Return the oldest ``n_rows`` cases, numbered by ``row_no``, with the total case count as ``n_matches``."""
    row_no = row_number().over(Window.orderBy("ts", "tx_id")).alias("row_no")
    return (
        cases.orderBy("ts", "tx_id")
        .limit(n_rows)
        .select(row_no, "*", expr(f"{cases.count()}L AS n_matches"))
    )


def read_output_or_empty(out: Outputs, name: str, schema: str) -> DataFrame:
    """Read an output, or log a warning and return an empty DataFrame if it does not exist yet."""
    if out.has(name):
        return out.read(name, schema)
    log.warning("there is no %s in %s yet", name, out.folder)
    return create_empty_df(out.spark, schema)


def paginate(
    df: DataFrame,
    order_by: Sequence[Column],
    page_size: int,
    page_no: int | None = None,
) -> DataFrame:
    """Prepend ``row_no`` and ``page_no``, and return all rows or one page. ``order_by`` must be ascending and unique.

    Early pages come from a single-scan top-k query. Later pages require numbering every row; to read many of those,
    persist the row numbers in a ``RecordStore``.
    """
    if page_no is not None and page_no * page_size <= MAX_TOP_ROWS:
        top_k = df.orderBy(*order_by).limit(max(page_no, 0) * page_size)
        numbered = top_k.withColumn(
            "position", row_number().over(Window.orderBy(*order_by)).cast("long")
        )
    else:
        sort_keys = {f"_order_{i}": column for i, column in enumerate(order_by)}
        keyed = materialize(df.withColumns(sort_keys))
        numbered = with_position(
            keyed, SliceBoundaries.sample(keyed, [], list(sort_keys))
        )
    pages = numbered.selectExpr(
        "position AS row_no",
        f"(position - 1) DIV {page_size} + 1 AS page_no",
        *df.columns,
    )
    return (
        pages
        if page_no is None
        else pages.filter(col("page_no") == page_no).orderBy("row_no").limit(page_size)
    )
