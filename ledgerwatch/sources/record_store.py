"""Indexed audit records for analyst queries: point lookup, pagination, and substring search on ids.

The store consists of three sorted tables: the records by ``row_no``, a ``tx_id`` index, and an n-gram index.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from ledgerwatch.errors import MissingInputError
from ledgerwatch.functions.times import epoch_micros
from ledgerwatch.operators import substrings
from ledgerwatch.operators.running import RunningAggregate, with_running_aggregates
from ledgerwatch.operators.slices import SliceBoundaries
from ledgerwatch.session import run_concurrently
from ledgerwatch.sources.location import Location
from ledgerwatch.sources.outputs import Outputs
from ledgerwatch.sources.scratch import materialize, release
from ledgerwatch.sources.sorted_table import FileLayout, SortedTable

PAGE_ROWS = 50
SEARCHED_FIELDS = ("tx_id", "payer_id")

# Maximum number of records fetched by point lookup on row_no. Larger requests use a semi join.
MAX_FETCHED = 1_000

_STORE, _VERSION = "record_store", "version"


@dataclass(frozen=True)
class RecordStore:
    """Deduplicated records with a 1-based ``row_no``, ordered by ``ts`` and ``tx_id``."""

    folder: Location

    @classmethod
    def open(cls, out: Outputs) -> RecordStore:
        """Open the existing store in an output directory."""
        if not out.has(_STORE):
            raise MissingInputError(
                f"there is no record store in {out.folder}; index the records first"
            )
        return cls(out.folder / _STORE)

    @classmethod
    def of(
        cls,
        records: DataFrame,
        version: str,
        out: Outputs,
        layout: FileLayout = FileLayout(),
    ) -> RecordStore:
        """Build a store from ``records``, or reuse the existing one if its ``version`` matches.

        Rows that share a ``tx_id`` must be exact duplicates.
        """
        if out.has(_STORE) and (out.folder / _STORE / _VERSION).read_text() == version:
            return cls.open(out)
        timestamped = records.withColumn("_at", epoch_micros("ts"))
        ranked = with_running_aggregates(
            timestamped,
            SliceBoundaries.sample(timestamped, [], ["_at", "tx_id"]),
            "tx_id",
            row_no=RunningAggregate("sum", "1"),
        )
        numbered = materialize(ranked.select("row_no", *records.columns))
        postings = substrings.build_ngram_postings(numbered, SEARCHED_FIELDS, "row_no")
        with out.replacing(_STORE) as staging_dir:
            run_concurrently(
                out.spark,
                lambda: SortedTable.write(
                    numbered, staging_dir / "records", ["row_no"], layout
                ),
                lambda: SortedTable.write(
                    numbered.select("tx_id", "row_no"),
                    staging_dir / "ids",
                    ["tx_id"],
                    layout,
                ),
                lambda: SortedTable.write(
                    postings, staging_dir / "grams", ["gram", "row_no"], layout
                ),
            )
            (staging_dir / _VERSION).write_text(version)
        release(numbered)
        return cls.open(out)

    def _table(self, name: str) -> SortedTable:
        return SortedTable.open(self.folder / name)

    def version(self) -> str:
        """Return the version of the records the store was built from."""
        return (self.folder / _VERSION).read_text()

    def records_at(self, places: DataFrame) -> DataFrame:
        """Return the records whose ``row_no`` appears in ``places``, without duplicates."""
        row_numbers = [
            row.row_no for row in places.select("row_no").take(MAX_FETCHED + 1)
        ]
        records = self._table("records")
        return (
            records.at(row_numbers)
            if len(row_numbers) <= MAX_FETCHED
            else records.all().join(places, "row_no", "left_semi")
        )

    def all(self) -> DataFrame:
        """Return all records."""
        return self._table("records").all()

    def record(self, tx_id: str) -> DataFrame:
        """Look up the record with this exact id, if any. Reads one row group from each of two tables."""
        return self.records_at(self._table("ids").at([tx_id]))

    def page(self, page_no: int, page_size: int = PAGE_ROWS) -> DataFrame:
        """Return one sorted page of records. Pages are 1-based, and an out-of-range page is empty."""
        page_df = self._table("records").between(
            (page_no - 1) * page_size + 1, page_no * page_size
        )
        return page_df.orderBy("row_no").limit(page_size)

    def search(self, text: str) -> DataFrame:
        """Return the records whose payment or payer id contains the trimmed text, ignoring case."""
        search_text = substrings.normalize_search_text(lit(text))
        prefix = (
            self.folder.spark.range(1)
            .select(substrings.ngram_probe_prefix(search_text))
            .first()[0]
        )
        candidates = self.records_at(self._table("grams").starting_with(prefix))
        return candidates.filter(substrings.contains_text(SEARCHED_FIELDS, search_text))

    def search_all(self, searches: DataFrame) -> DataFrame:
        """Return one row per record and matching ``search_text``. ``searches`` must be normalized and materialized."""
        return substrings.match_substrings(
            searches, self._table("grams").all(), self.all(), SEARCHED_FIELDS, "row_no"
        )
