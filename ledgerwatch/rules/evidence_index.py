"""An inverted index over the evidence in a record store, so that queries avoid a full scan of the audit trail.

Each scalar in a record's evidence produces a *term*: a hash of its rule name, path field names, type and value.
Array indices are omitted, so ``matches.0.list_type`` and ``matches.*.list_type`` map to the same term. An index lookup
only returns candidates, which are then verified against the stored records.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, split, xxhash64

from ledgerwatch.errors import MissingInputError
from ledgerwatch.rules.evidence import (
    INDEX_WILDCARD,
    Scalar,
    to_scalar_columns,
    flatten_evidence,
    has_evidence,
)
from ledgerwatch.sources.outputs import Outputs
from ledgerwatch.sources.record_store import RecordStore
from ledgerwatch.sources.scratch import materialize, release
from ledgerwatch.sources.sorted_table import FileLayout, SortedTable

_INDEX, _VERSION = "evidence_index", "version"


def _term_hash() -> Column:
    path_keys = F.filter(
        split("path", r"\."),
        lambda step: (step != INDEX_WILDCARD) & ~step.rlike(r"^\p{Nd}+$"),
    )
    return xxhash64(
        "rule_name",
        path_keys,
        "value_type",
        "number_value",
        "text_value",
        "boolean_value",
    ).alias("term")


def _is_index_current(out: Outputs, store: RecordStore) -> bool:
    return (
        out.has(_INDEX)
        and (out.folder / _INDEX / _VERSION).read_text() == store.version()
    )


@dataclass(frozen=True)
class EvidenceIndex:
    """Maps sorted ``terms`` to the row numbers of the records in ``store`` that contain them."""

    store: RecordStore
    terms: SortedTable

    @classmethod
    def open(cls, out: Outputs) -> EvidenceIndex:
        """Open the index in an output folder. Raises ``MissingInputError`` if it is missing or stale."""
        store = RecordStore.open(out)
        if not _is_index_current(out, store):
            raise MissingInputError(
                f"the records in {out.folder} have no evidence index; index their evidence first"
            )
        return cls(store, SortedTable.open(out.folder / _INDEX))

    @classmethod
    def build(cls, out: Outputs, layout: FileLayout = FileLayout()) -> EvidenceIndex:
        """Index the folder's record store unless the index is up to date. Frequent terms span multiple files."""
        store = RecordStore.open(out)
        if not _is_index_current(out, store):
            terms = materialize(
                flatten_evidence(store.all(), ["row_no"])
                .select(_term_hash(), "row_no")
                .distinct()
            )
            with out.replacing(_INDEX) as staging_dir:
                SortedTable.write(terms, staging_dir, ["term", "row_no"], layout)
                (staging_dir / _VERSION).write_text(store.version())
            release(terms)
        return cls.open(out)

    def search(self, rule_name: str, path: str, expected: Scalar) -> DataFrame:
        """Return the records that satisfy ``has_evidence``."""
        query = {
            "rule_name": lit(rule_name),
            "path": lit(path),
            **to_scalar_columns(expected),
        }
        term = (
            self.store.folder.spark.range(1, numPartitions=1)
            .withColumns(query)
            .select(_term_hash())
            .first()
            .term
        )
        return self.store.records_at(self.terms.at([term])).filter(
            has_evidence(rule_name, path, expected)
        )
