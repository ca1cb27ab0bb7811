"""Hard negative mining: for each anchor and its top positives, find rows with other labels that score just below.

Vectors are quantized to integers so that scores and ties are exact on every machine. Anchors and candidates are
hash-partitioned into blocks by id, regardless of label, and each task processes one *tile*: an anchor block paired
with a candidate block. The task multiplies them in chunks (see ``strassen``) and keeps only top-k heaps of candidates,
which Spark then merges. The first pass finds the positives. Their scores define the score ranges in which the second
pass searches for negatives.
"""

from __future__ import annotations

import heapq
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial, reduce
from math import ceil
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    col,
    count,
    count_if,
    desc,
    expr,
    lit,
    row_number,
)

from ledgerwatch.errors import InvalidInputError
from ledgerwatch.llm.shards import materialize_compressed
from ledgerwatch.llm.strassen import inner_products
from ledgerwatch.llm.text import flat
from ledgerwatch.session import get_task_count
from ledgerwatch.sources.scratch import materialize_and_measure, release

# Target number of vector components per block, and the row limit per block.
BLOCK_VALUES, MAX_BLOCK_ROWS = 2**21, 16_384

_PIECE_ANCHORS, _PIECE_CANDIDATES = 256, 1024

# Candidates are replicated once per anchor block, so limit how many blocks are processed at a time.
_ANCHOR_BLOCKS_PER_PASS = 2

_SENTINEL_SCORE = np.iinfo(np.int64).min
_HEAP_ENTRY_SCHEMA = "anchor_id long, heap long, vec_id long, score long"


@dataclass(frozen=True)
class MiningConfig:
    """Positives per anchor, negatives per positive, and the negatives' score range in percent of the positive's."""

    n_positives: int = 5
    n_negatives: int = 5
    min_percent: int = 80
    max_percent: int = 100
    scale: int = 256

    def window(self, positive_scores: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the inclusive lower and upper integer bounds on a negative's score."""
        exact_scores = positive_scores.astype(object)
        bounds = (
            -(-exact_scores * self.min_percent // 100),
            exact_scores * self.max_percent // 100,
        )
        return tuple(
            bound.clip(_SENTINEL_SCORE, -_SENTINEL_SCORE - 1).astype(np.int64)
            for bound in bounds
        )


class _TopKHeaps:
    """One min-heap of the top-k candidates per anchor. Ties are broken in favor of the smaller id."""

    def __init__(self, n_anchors: int, k: int):
        self._heaps = [[(_SENTINEL_SCORE, 0)] * k for _ in range(n_anchors)]
        self._worst = np.full(n_anchors, _SENTINEL_SCORE)

    def offer(
        self,
        anchor_indices: np.ndarray,
        candidate_ids: np.ndarray,
        scores: np.ndarray,
        is_eligible: np.ndarray,
    ) -> None:
        """Update the anchors' heaps with eligible candidates. ``candidate_ids`` must ascend within and across calls."""
        scores = np.where(is_eligible, scores, _SENTINEL_SCORE)
        while len(anchor_indices):
            rows = np.arange(len(anchor_indices))
            best_cols = scores.argmax(axis=1)
            best_scores = scores[rows, best_cols]
            in_top_k = best_scores > self._worst[anchor_indices]
            for anchor_idx, score, vec_id in np.column_stack(
                [anchor_indices, best_scores, candidate_ids[best_cols]]
            )[in_top_k].tolist():
                heapq.heapreplace(self._heaps[anchor_idx], (score, -vec_id))
                self._worst[anchor_idx] = self._heaps[anchor_idx][0][0]
            scores[rows, best_cols] = _SENTINEL_SCORE
            anchor_indices = anchor_indices[in_top_k]
            scores = scores[in_top_k]

    def entries(self, anchor_ids: np.ndarray, heap_id: int) -> pa.Table:
        """Return all heap entries as a table, with ``heap_id`` in the ``heap`` column."""
        rows = [
            (anchor_id, heap_id, -negated_id, score)
            for anchor_id, heap in zip(anchor_ids.tolist(), self._heaps, strict=True)
            for score, negated_id in heap
            if score != _SENTINEL_SCORE
        ]
        return pa.table(
            list(np.array(rows, np.int64).reshape(-1, 4).T),
            ["anchor_id", "heap", "vec_id", "score"],
        )


def _to_padded_matrix(lists: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Convert variable-length lists to a zero-padded matrix and a mask of its non-padding cells."""
    lengths = flat(pc.list_value_length(lists)).to_numpy()
    is_filled = np.arange(lengths.max(initial=0)) < lengths[:, None]
    matrix = np.zeros(is_filled.shape, np.int64)
    matrix[is_filled] = flat(lists).flatten().to_numpy()
    return matrix, is_filled


class _Block(NamedTuple):
    """Rows of a tile, sorted by id. ``places`` holds their row indices, and ``labels`` are integer-encoded."""

    places: np.ndarray
    ids: np.ndarray
    labels: np.ndarray
    vectors: np.ndarray

    def pieces(self, chunk_size: int) -> list[_Block]:
        return [
            _Block(*(field[start : start + chunk_size] for field in self))
            for start in range(0, len(self.ids), chunk_size)
        ]


class _Tile:
    def __init__(self, table: pa.Table):
        labels = table["label"].unique()
        table = table.sort_by("vec_id")

        def to_block(rows: pa.Table) -> _Block:
            label_codes = pc.index_in(rows["label"], labels).to_numpy()
            return _Block(
                np.arange(len(rows)),
                rows["vec_id"].to_numpy(),
                label_codes,
                _to_padded_matrix(rows["vector"])[0],
            )

        self.anchor_rows = table.filter(table["is_anchor"])
        self.anchors = to_block(self.anchor_rows)
        self.candidates = to_block(table.filter(pc.invert(table["is_anchor"])))

    def scores(self) -> Iterator[tuple[_Block, _Block, np.ndarray]]:
        for anchors in self.anchors.pieces(_PIECE_ANCHORS):
            for candidates in self.candidates.pieces(_PIECE_CANDIDATES):
                yield anchors, candidates, inner_products(
                    anchors.vectors, candidates.vectors
                )


def _build_positive_heaps(tile: _Tile, mining: MiningConfig) -> pa.Table:
    heaps = _TopKHeaps(len(tile.anchors.ids), mining.n_positives)
    for anchors, candidates, scores in tile.scores():
        is_eligible = (anchors.labels[:, None] == candidates.labels) & (
            anchors.ids[:, None] != candidates.ids
        )
        heaps.offer(anchors.places, candidates.ids, scores, is_eligible)
    return heaps.entries(tile.anchors.ids, 0)


def _build_negative_heaps(tile: _Tile, mining: MiningConfig) -> pa.Table:
    """Collect a tile's top negatives. Heap ``n`` of an anchor holds the negatives for its positive of rank ``n``."""
    positive_scores, has_positive = _to_padded_matrix(
        tile.anchor_rows["positive_scores"]
    )
    min_scores, max_scores = mining.window(positive_scores)
    max_scores[~has_positive] = _SENTINEL_SCORE
    heaps_by_rank = [
        _TopKHeaps(len(tile.anchors.ids), mining.n_negatives)
        for _ in range(mining.n_positives)
    ]
    for anchors, candidates, scores in tile.scores():
        label_differs = anchors.labels[:, None] != candidates.labels
        for heaps, low, high in zip(
            heaps_by_rank,
            min_scores[anchors.places].T,
            max_scores[anchors.places].T,
            strict=False,
        ):
            is_eligible = (
                label_differs & (low[:, None] <= scores) & (scores <= high[:, None])
            )
            heaps.offer(anchors.places, candidates.ids, scores, is_eligible)
    return pa.concat_tables(
        [
            heaps.entries(tile.anchors.ids, rank)
            for rank, heaps in enumerate(heaps_by_rank, start=1)
        ]
    )


@dataclass(frozen=True)
class _Tiling:
    candidates: DataFrame
    n_candidate_blocks: int
    n_anchor_blocks: int

    def _tiles(self, anchors: DataFrame, anchor_blocks: range) -> DataFrame:
        """Return the rows of every tile for the given anchor blocks, with one tile per partition."""
        n_cols = self.n_candidate_blocks
        anchors = anchors.withColumn(
            "row",
            expr(
                f"pmod(xxhash64(1, vec_id), {self.n_anchor_blocks}) - {anchor_blocks[0]}"
            ),
        )
        anchors = anchors.filter(col("row").between(0, len(anchor_blocks) - 1))
        anchors = anchors.withColumn(
            "column", expr(f"explode(sequence(0L, {n_cols - 1}))")
        )
        candidates = self.candidates.withColumns(
            {
                "is_anchor": lit(False),
                "column": expr(f"pmod(xxhash64(vec_id), {n_cols})"),
                "row": expr(f"explode(sequence(0L, {len(anchor_blocks) - 1}))"),
            }
        )
        combined_df = anchors.unionByName(candidates, allowMissingColumns=True)
        tile_id = expr(f"INT(row * {n_cols} + column)")
        return combined_df.withColumn("tile", tile_id).repartitionById(
            len(anchor_blocks) * n_cols, "tile"
        )

    def best(
        self, anchors: DataFrame, build_heaps: Callable[[_Tile], pa.Table], k: int
    ) -> DataFrame:
        """Merge all tiles' heaps and keep the top ``k`` by ``rank``. Spark limits them before and after the shuffle."""
        rank = row_number().over(
            Window.partitionBy("anchor_id", "heap").orderBy(desc("score"), "vec_id")
        )
        anchor_blocks = range(self.n_anchor_blocks)
        pass_results = []
        for start in anchor_blocks[::_ANCHOR_BLOCKS_PER_PASS]:
            tiles = self._tiles(
                anchors, anchor_blocks[start : start + _ANCHOR_BLOCKS_PER_PASS]
            ).groupBy("tile")
            entries = tiles.applyInArrow(
                lambda table: build_heaps(_Tile(table)), _HEAP_ENTRY_SCHEMA
            )
            pass_results.append(
                materialize_compressed(
                    entries.withColumn("rank", rank).filter(col("rank") <= k)
                )
            )
        if len(pass_results) == 1:
            return pass_results[0]
        merged = materialize_compressed(reduce(DataFrame.union, pass_results))
        release(*pass_results)
        return merged


def _quantize_embeddings(df: DataFrame, is_anchor: Column, scale: int) -> DataFrame:
    """Return one valid row per id with its quantized ``vector``, which is null if its scores could overflow int64."""
    non_null_df = df.select(
        col("vec_id").cast("long"),
        col("label").cast("string"),
        col("embedding").cast("array<double>"),
        is_anchor.eqNullSafe(True).alias("is_anchor"),
    ).dropna()
    fits_int64 = f"aggregate(embedding, 0D, (total, x) -> total + pow(abs({scale} * x) + 1, 2)) < 9.2e18"
    vector_expr = f"IF({fits_int64}, transform(embedding, x -> floor({scale} * x)), NULL) AS vector"
    return (
        non_null_df.filter(
            "forall(embedding, x -> (abs(x) < DOUBLE('infinity')) IS TRUE)"
        )
        .groupBy("vec_id")
        .agg(expr(f"min(struct(label, {vector_expr}, is_anchor)) AS first"))
        .select("vec_id", "first.*")
    )


def mine_hard_negatives(
    df: DataFrame,
    is_anchor: Column,
    mining: MiningConfig = MiningConfig(),
    values_per_block: int = BLOCK_VALUES,
) -> DataFrame:
    """Mine triplets from ``vec_id``, ``embedding`` and ``label`` by comparing every anchor with every row.

    Returns ``anchor_id``, ``positive_id``, 1-based ``rank``, ``negative_id``, ``positive_score`` and
    ``negative_score``. Each component ``x`` is quantized to ``floor(scale * x)``, and a score is the inner product with
    the anchor. Candidates are ranked by descending score, then ascending id. Positives are the top other rows with the
    anchor's label. A positive's negatives are the top rows with a different label in its score range, which is empty
    if the positive scores below 0.

    Rows with a null id, label or vector, or with a null or non-finite component, are dropped. Shorter vectors are
    zero-padded. Rows are deduplicated by id, keeping the one that sorts first by label and vector. Other columns are
    ignored, and empty input returns no triplets. Raises ``InvalidInputError`` if a vector is large enough for a score
    to overflow 64 bits.
    """
    vectors, stats = materialize_and_measure(
        _quantize_embeddings(df, is_anchor, mining.scale),
        n_rows=count("*"),
        n_anchors=count_if("is_anchor"),
        width=F.max(array_size("vector")),
        too_large=expr("min(IF(vector IS NULL, vec_id, NULL))"),
    )
    if stats["too_large"] is not None:
        raise InvalidInputError(
            f"scores of vector {stats['too_large']} may not fit 64 bits; choose a smaller scale"
        )
    rows_per_block = min(ceil(values_per_block / (stats["width"] or 1)), MAX_BLOCK_ROWS)
    min_parallelism = min(
        get_task_count(df.sparkSession), ceil(stats["n_rows"] / _PIECE_CANDIDATES)
    )
    n_candidate_blocks = max(ceil(stats["n_rows"] / rows_per_block), min_parallelism, 1)
    tiling = _Tiling(
        vectors, n_candidate_blocks, max(ceil(stats["n_anchors"] / rows_per_block), 1)
    )

    positives = tiling.best(
        vectors.filter("is_anchor"),
        partial(_build_positive_heaps, mining=mining),
        mining.n_positives,
    )
    sorted_scores = expr("sort_array(collect_list(score), false) AS positive_scores")
    scores_by_anchor = positives.groupBy(col("anchor_id").alias("vec_id")).agg(
        sorted_scores
    )
    anchors = vectors.filter("is_anchor").join(scores_by_anchor, "vec_id")
    negatives = tiling.best(
        anchors, partial(_build_negative_heaps, mining=mining), mining.n_negatives
    )
    release(vectors)

    positive_pairs = positives.selectExpr(
        "anchor_id", "rank AS heap", "vec_id AS positive_id", "score AS positive_score"
    )
    return positive_pairs.join(negatives, ["anchor_id", "heap"]).selectExpr(
        "anchor_id",
        "positive_id",
        "rank",
        "vec_id AS negative_id",
        "positive_score",
        "score AS negative_score",
    )
