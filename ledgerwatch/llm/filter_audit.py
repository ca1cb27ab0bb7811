"""Audit how corpus filters interact: what each removes at each step of each ordering, in a single pass over the texts.

Spark aggregates documents into counts per group (the ``part`` column) and *failure mask*, a bitmask of the filters a
document fails. A group of any size then fits in one row of at most ``2 ** n_filters`` masks. Its decision diagram is
reordered for each filter order, and the path on which every filter passes gives the step counts for that order.
"""

from collections.abc import Iterator, Mapping, Sequence
from enum import Enum

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    collect_list,
    expr,
    lit,
    struct,
    when,
)

from ledgerwatch.llm.decision_diagram import DecisionDiagram, adjacent_swap_permutations
from ledgerwatch.sources.scratch import materialize, release

# Eight filters have 40,320 permutations. Explicit orders allow more filters, as long as a group's masks fit in one row.
MAX_FILTERS_IN_ALL_ORDERS, MAX_FILTERS = 8, 16


class CorpusFilter(Enum):
    """Filters that need more than one row to evaluate. ``EXACT_COPY`` fails a text shared with a smaller ``doc_id``."""

    EXACT_COPY = "exact copy"


Filters = Mapping[str, Column | CorpusFilter]


def _flag_exact_duplicates(df: DataFrame, duplicate_bits: int) -> DataFrame:
    """Set ``duplicate_bits`` in the mask of duplicates. The join key includes the id to avoid skew on common texts."""
    originals = df.groupBy("digest").agg(
        F.min("doc_id").alias("doc_id"), lit(True).alias("is_original")
    )
    joined = df.join(originals, ["doc_id", "digest"], "left")
    return joined.withColumn(
        "mask", expr(f"mask | IF(is_original OR doc_id IS NULL, 0, {duplicate_bits})")
    )


def count_by_failure_mask(
    docs: DataFrame, filters: Filters, group_col: Column, tags: DataFrame | None = None
) -> DataFrame:
    """Count documents per ``part`` and failure ``mask``. ``counts`` holds the total, followed by one count per tag."""
    filter_bits = [(1 << i, condition) for i, condition in enumerate(filters.values())]
    duplicate_bits = sum(
        bit for bit, condition in filter_bits if condition is CorpusFilter.EXACT_COPY
    )
    row_mask = sum(
        (
            when(condition, bit).otherwise(0)
            for bit, condition in filter_bits
            if isinstance(condition, Column)
        ),
        lit(0),
    )
    evaluated_df = materialize(
        docs.select(
            "doc_id",
            coalesce(group_col.cast("string"), lit("")).alias("part"),
            row_mask.alias("mask"),
            expr("unhex(sha2(nvl(text, ''), 256))" if duplicate_bits else "0").alias(
                "digest"
            ),
        )
    )
    doc_counts = evaluated_df.groupBy(evaluated_df.columns).count()
    count_exprs = ["sum(count)"]
    if duplicate_bits:
        doc_counts = _flag_exact_duplicates(doc_counts, duplicate_bits)
    if tags is not None:
        tag_flags = [bool_or(tags[name]) for name in _get_tag_columns(tags)]
        doc_counts = doc_counts.join(
            tags.groupBy("doc_id").agg(array(*tag_flags).alias("marks")),
            "doc_id",
            "left",
        )
        count_exprs += [f"sum(IF(marks[{i}], count, 0))" for i in range(len(tag_flags))]
    mask_counts = materialize(
        doc_counts.groupBy("part", "mask").agg(
            array(*map(expr, count_exprs)).alias("counts")
        )
    )
    release(evaluated_df)
    return mask_counts


def _get_tag_columns(tags: DataFrame | None) -> list[str]:
    return [] if tags is None else tags.drop("doc_id").columns


def _count_removed_first_and_last(
    diagram: DecisionDiagram, filter_idx: int
) -> tuple[int, int]:
    """Count the documents a filter removes when applied first (all its failures) and last (its unique failures)."""
    diagram.reorder([filter_idx])
    _, removed_if_first = diagram.all_pass_path()[0]
    diagram.reorder(diagram.order[1:])
    _, removed_if_last = diagram.all_pass_path()[-1]
    return removed_if_first[0], removed_if_last[0]


def _compute_step_counts(
    diagram: DecisionDiagram, orders: np.ndarray
) -> list[np.ndarray]:
    """Compute the count columns for one group, with one row per order and step."""
    steps, step_filters = [], orders.ravel()
    for order in orders.tolist():
        diagram.reorder(order)
        steps += diagram.all_pass_path()
    (kept, *_), (removed, *removed_by_tag) = np.array(steps, np.int64).transpose(
        1, 2, 0
    )
    total_fails, unique_fails = np.array(
        [_count_removed_first_and_last(diagram, i) for i in range(orders.shape[1])],
        np.int64,
    ).T
    shapley = np.zeros_like(total_fails)
    np.add.at(shapley, step_filters, removed)
    return [
        kept,
        removed,
        total_fails[step_filters] - removed,
        unique_fails[step_filters],
        *removed_by_tag,
        shapley[step_filters],
    ]


def _orders_to_indices(
    filter_names: Sequence[str], orders: Sequence[Sequence[str]] | None
) -> np.ndarray:
    max_filters = MAX_FILTERS_IN_ALL_ORDERS if orders is None else MAX_FILTERS
    if not 1 <= len(filter_names) <= max_filters:
        raise ValueError(
            f"from 1 to {max_filters} filters can be audited in this way, not {len(filter_names)}"
        )
    if orders is None:
        return np.array(list(adjacent_swap_permutations(len(filter_names))))
    if not orders or any(sorted(order) != sorted(filter_names) for order in orders):
        raise ValueError("give at least one order, and name every filter once in each")
    return np.array([[filter_names.index(name) for name in order] for order in orders])


def audit_filters(
    docs: DataFrame,
    filters: Filters,
    group_col: Column,
    tags: DataFrame | None = None,
    orders: Sequence[Sequence[str]] | None = None,
    separator: str = ">",
) -> DataFrame:
    """Return one row per ``part``, ``filter_order`` (all permutations, or those in ``orders``) and 1-based ``step``.

    ``part`` is the value of ``group_col``. ``filters`` maps names to failure conditions, and ``tags`` has ``doc_id``
    and boolean columns. Each row counts the group's documents that are ``kept`` after the step, are ``removed`` by it,
    fail its filter but were removed earlier (``redundant``), or fail only that filter (``unique_fails``).
    ``<tag>_lost`` counts the removed documents with that tag, and ``shapley`` sums the filter's ``removed`` over all
    audited orders.

    A null condition passes, and a null group or text is treated as the empty string. Texts of any length are compared
    in full, by SHA-256. Duplicate rows are counted separately, and rows with equal or null ids are never flagged as
    duplicates of each other. A document has a tag if it is true in any of its rows in ``tags``. Empty input returns no
    rows, and other columns are ignored.
    """
    filter_names = list(filters)
    order_indices = _orders_to_indices(filter_names, orders)
    order_labels = [
        separator.join(filter_names[i] for i in order) for order in order_indices
    ]
    lost_columns = [f"{name}_lost" for name in _get_tag_columns(tags)]
    count_columns = [
        "kept",
        "removed",
        "redundant",
        "unique_fails",
        *lost_columns,
        "shapley",
    ]

    def audit_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        order_idx, step_idx = np.divmod(
            np.arange(order_indices.size, dtype=np.int32), len(filter_names)
        )
        step_columns = {
            "filter_order": pa.array(order_labels).take(order_idx),
            "step": step_idx + 1,
        }
        for batch in batches:
            for group, masks in zip(batch["part"], batch["masks"], strict=True):
                diagram = DecisionDiagram(
                    {row["mask"]: tuple(row["counts"]) for row in masks.as_py()},
                    len(filter_names),
                )
                counts = dict(
                    zip(
                        count_columns,
                        _compute_step_counts(diagram, order_indices),
                        strict=True,
                    )
                )
                yield pa.record_batch(
                    {
                        "part": pa.repeat(group, order_indices.size),
                        **step_columns,
                        **counts,
                    }
                )

    mask_counts = count_by_failure_mask(docs, filters, group_col, tags)
    masks_by_group = mask_counts.groupBy("part").agg(
        collect_list(struct("mask", "counts")).alias("masks")
    )
    schema = ", ".join(
        [
            "part string, filter_order string, step int",
            *[f"`{name}` long" for name in count_columns],
        ]
    )
    return masks_by_group.mapInArrow(audit_groups, schema)
