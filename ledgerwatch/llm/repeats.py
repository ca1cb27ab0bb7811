"""Exact substring deduplication: remove passages found in an earlier document, using suffix arrays built column-wise.

Column-wise construction works best on many short strings, and a single index of the whole corpus would not fit on one
machine. The index is therefore partitioned by content:

1. Every window of ``min_length`` bytes has an *anchor* (minimizer): its fixed-length substring with the smallest hash.
   Equal windows have equal anchors. Consecutive windows that share an anchor form a *fragment*, which is shorter than
   two windows.
2. Anchors are counted across the corpus. An anchor that occurs only once cannot belong to a repeated window.
3. The remaining fragments are shuffled by anchor, deduplicated, and split into collections of bounded size.
4. The Burrows-Wheeler transform and longest common prefix (LCP) array are built for each collection. A run of suffixes
   that share ``min_length`` bytes represents one window, which is marked as a duplicate in all but the earliest
   document of the run.

To avoid skew, the fragments of a hot anchor are split into single windows and partitioned by their full content, so
even a passage shared by a third of all documents does not produce a large collection. Hashes are only used for
partitioning; matches are decided by comparing bytes.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from math import ceil
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql.functions import array, arrow_udf, coalesce, col, expr, xxhash64

from ledgerwatch.functions.arrays import values_to_list_array
from ledgerwatch.llm.collection_index import build_index
from ledgerwatch.llm.shards import (
    SHARD_BYTES,
    KeyOccurrences,
    ShardedCorpus,
    look_up_counts,
    pack_by_shard,
    materialize_compressed,
    unpack_fields,
)
from ledgerwatch.llm.text import (
    from_byte_buffer,
    slice_by_size,
    to_byte_buffer,
    flat,
    sizes_to_offsets,
    concat_ranges,
    is_run_start,
    runs,
    mix64,
    hash_strings,
    to_struct_array,
    rolling_hashes,
)
from ledgerwatch.session import configured
from ledgerwatch.sources.scratch import release

SPANS_TYPE = "array<struct<start: long, end: long>>"

_SCAN_BYTES = 2**15
_POSITION_MASK = np.uint64(2**16 - 1)
_FRAGMENTS_PER_ROW = 2**15
_FRAGMENTS_PER_COLLECTION = 2**13

# A row of fragments takes megabytes. Parquet and Arrow defaults assume small rows and would buffer all of a task's rows.
_SMALL_ROW_GROUP_OPTIONS = {
    "parquet.block.row.count.limit": "2",
    "parquet.enable.dictionary": "false",
}
_SMALL_ARROW_BATCH_CONF = {"spark.sql.execution.arrow.maxBytesPerBatch": str(8 * 2**20)}

# Each distinct fragment is stored once with its smallest doc_id (owner). The use_* columns list its occurrences.
_FRAGMENT_SCHEMA = """
    address long, number array<int>, key array<long>, owner array<long>, content array<binary>,
    use_doc array<long>, use_version array<long>, use_start array<int>, use_windows array<byte>, use_form array<int>"""


class _Fragments(NamedTuple):
    start: np.ndarray
    n_windows: np.ndarray
    anchor: np.ndarray


def _gather_windows(content: np.ndarray, starts: np.ndarray, width: int) -> np.ndarray:
    return sliding_window_view(
        np.concatenate([content, np.zeros(width, np.uint8)]), width
    )[starts]


@dataclass(frozen=True)
class _RepeatSearch:
    min_length: int
    crowded_from: int

    @property
    def max_windows(self) -> int:
        """Number of possible anchor positions in a window, capped so that a fragment's windows fit in one bitmask."""
        return min(self.min_length // 2 + 2, self.min_length, 32)

    def fragments(self, content: np.ndarray, offsets: np.ndarray) -> _Fragments:
        """Return, in order, the fragments of the texts that ``offsets`` delimit in ``content``."""
        window_counts = np.maximum(np.diff(offsets) - self.min_length + 1, 0)
        in_one_text = np.repeat(
            np.tile([True, False], len(window_counts)),
            np.stack([window_counts, np.diff(offsets) - window_counts], 1).flat,
        )
        results = [
            _Fragments(
                np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, np.uint64)
            )
        ]
        for chunk_start in range(0, len(content) - self.min_length + 1, _SCAN_BYTES):
            chunk = content[
                chunk_start : chunk_start + _SCAN_BYTES + self.min_length - 1
            ].astype(np.uint64)
            hashes = rolling_hashes(chunk, self.min_length - self.max_windows + 1)
            minimizers = (hashes & ~_POSITION_MASK) | np.arange(
                len(hashes), dtype=np.uint64
            )
            covered = 1
            while covered < self.max_windows:
                step = min(covered, self.max_windows - covered)
                minimizers = np.minimum(minimizers[:-step], minimizers[step:])
                covered = covered + step
            is_window = in_one_text[chunk_start : chunk_start + len(minimizers)]
            starts, sizes = runs(minimizers, is_window)
            starts, sizes = starts[is_window[starts]], sizes[is_window[starts]]
            results.append(
                _Fragments(
                    starts + chunk_start,
                    sizes,
                    mix64(hashes[minimizers[starts] & _POSITION_MASK]),
                )
            )
        return _Fragments(*map(np.concatenate, zip(*results, strict=True)))

    def anchors(self, shard: pa.Table) -> KeyOccurrences:
        """Return the anchor of every fragment in a shard."""
        return KeyOccurrences(self.fragments(*to_byte_buffer(shard["text"])).anchor)

    def cut(self, shard: pa.Table, counts: pa.Table) -> pa.Table:
        """Extract a shard's distinct fragments and their occurrences, keeping only anchors that occur more than once."""
        shard = shard.sort_by([("doc_id", "ascending"), ("version", "ascending")])
        shard = shard.filter(
            is_run_start(shard["doc_id"].to_numpy(), shard["version"].to_numpy())
        )
        doc_ids = shard["doc_id"].to_numpy()
        versions = shard["version"].to_numpy()
        content, offsets = to_byte_buffer(shard["text"])
        fragments = self.fragments(content, offsets)
        anchor_counts, _ = look_up_counts(counts, fragments.anchor)
        is_hot = anchor_counts >= self.crowded_from
        n_parts = np.where(is_hot, fragments.n_windows, anchor_counts > 0)

        tables, n_distinct = [], 0
        for chunk in list(slice_by_size(n_parts, _FRAGMENTS_PER_ROW)) or [slice(0, 0)]:
            fragment_idx = np.repeat(np.arange(chunk.start, chunk.stop), n_parts[chunk])
            starts = fragments.start[fragment_idx] + concat_ranges(n_parts[chunk])
            n_windows = np.where(
                is_hot[fragment_idx], 1, fragments.n_windows[fragment_idx]
            )
            rows = np.searchsorted(offsets, starts, "right") - 1

            encoded = self._contents(content, starts, n_windows).dictionary_encode()
            codes = encoded.indices.to_numpy()
            first_idx = np.flatnonzero(is_run_start(np.maximum.accumulate(codes)))
            keys = fragments.anchor[fragment_idx[first_idx]]
            is_keyed_by_content = is_hot[fragment_idx[first_idx]]
            keys[is_keyed_by_content] = hash_strings(
                encoded.dictionary.filter(is_keyed_by_content)
            )
            min_doc_ids = doc_ids[rows[first_idx]]
            fragment_ids = np.where(
                doc_ids[rows] > min_doc_ids[codes], -1, codes + n_distinct
            )
            # Merge adjacent windows of a split fragment back into one occurrence if they are already known duplicates.
            occurrence_idx, n_merged = runs(
                fragment_idx,
                np.where(fragment_ids < 0, -1, np.arange(len(fragment_idx))),
            )
            columns = {
                "number": np.arange(n_distinct, n_distinct + len(keys), dtype=np.int32),
                "key": keys.view(np.int64),
                "owner": min_doc_ids,
                "content": encoded.dictionary,
                "use_doc": doc_ids[rows[occurrence_idx]],
                "use_version": versions[rows[occurrence_idx]],
                "use_start": (starts - offsets[rows])[occurrence_idx].astype(np.int32),
                "use_windows": (n_windows[occurrence_idx] * n_merged).astype(np.int8),
                "use_form": fragment_ids[occurrence_idx],
            }
            arrays = {
                name: values_to_list_array(values, [len(values)])
                for name, values in columns.items()
            }
            tables.append(pa.table({"address": shard["address"][:1], **arrays}))
            n_distinct += len(keys)
        return pa.concat_tables(tables)

    def _contents(
        self, content: np.ndarray, starts: np.ndarray, n_windows: np.ndarray
    ) -> pa.BinaryArray:
        lengths = n_windows + self.min_length - 1
        width = self.max_windows + self.min_length - 1
        first, last = (starts[0], starts[-1]) if len(starts) else (0, 0)
        matrix = _gather_windows(content[first : last + width], starts - first, width)
        return from_byte_buffer(
            matrix[np.arange(width) < lengths[:, None]], sizes_to_offsets(lengths)
        )

    def send(
        self, batches: Iterator[pa.RecordBatch], n_buckets: int
    ) -> Iterator[pa.RecordBatch]:
        """Partition distinct fragments into buckets by key. Within a bucket, the key's upper half identifies anchors."""
        for batch in batches:
            for chunk in slice_by_size(
                batch["key"].value_lengths().to_numpy(), 4 * _FRAGMENTS_PER_ROW
            ):
                keys, doc_ids, fragment_ids, source_shards = unpack_fields(
                    batch[chunk], "key", "owner", "number", "address"
                )
                payload = {
                    "owner": doc_ids,
                    "content": batch["content"][chunk].flatten(),
                }
                short_keys = (keys >> 32).astype(np.int32)
                packed = pack_by_shard(
                    keys % n_buckets,
                    key=short_keys,
                    **payload,
                    sender=source_shards,
                    number=fragment_ids,
                )
                yield from packed.to_batches()

    def judge(self, bucket: pa.Table) -> pa.Table:
        """Return a bitmask of each fragment's windows that occur in an earlier document, packed by source shard."""
        keys, doc_ids, source_shards, fragment_ids = unpack_fields(
            bucket, "key", "owner", "sender", "number"
        )
        encoded = flat(bucket["content"]).flatten().dictionary_encode()
        codes = encoded.indices.to_numpy()
        fragment_keys = np.empty(len(encoded.dictionary), keys.dtype)
        fragment_keys[codes] = keys
        min_doc_ids = np.full(len(fragment_keys), np.iinfo(np.int64).max)
        np.minimum.at(min_doc_ids, codes, doc_ids)

        # Skip anchors with only one distinct fragment, since there is nothing to compare it with.
        key_order = np.argsort(fragment_keys)
        _, sizes = runs(fragment_keys[key_order])
        key_order = key_order[np.repeat(sizes > 1, sizes)]
        sizes = sizes[sizes > 1]
        bounds = sizes_to_offsets(sizes)
        duplicate_masks = np.zeros(len(fragment_keys), np.int64)
        for anchor_slice in slice_by_size(sizes, _FRAGMENTS_PER_COLLECTION):
            members = key_order[bounds[anchor_slice.start] : bounds[anchor_slice.stop]]
            duplicate_masks[members] = self._lost_windows(
                encoded.dictionary.take(members), min_doc_ids[members]
            )

        duplicate_masks = np.where(
            doc_ids > min_doc_ids[codes], -1, duplicate_masks[codes]
        )
        return pack_by_shard(
            source_shards[duplicate_masks != 0],
            number=fragment_ids[duplicate_masks != 0],
            lost=duplicate_masks[duplicate_masks != 0],
        )

    def _lost_windows(
        self, collection: pa.BinaryArray, doc_ids: np.ndarray
    ) -> np.ndarray:
        content, offsets = to_byte_buffer(collection)
        longest_first = np.argsort(-np.diff(offsets))
        lengths = np.diff(offsets)[longest_first]
        index = build_index(
            _gather_windows(content, offsets[longest_first], lengths[0]), lengths
        )

        is_window = lengths[index.string] - index.offset >= self.min_length
        string_idx = longest_first[index.string[is_window]]
        positions = index.offset[is_window].astype(np.int64)
        is_new_run = index.common_prefix[is_window] < self.min_length
        min_doc_ids = np.minimum.reduceat(
            doc_ids[string_idx], np.flatnonzero(is_new_run)
        )[np.cumsum(is_new_run) - 1]
        duplicate_masks = np.zeros(len(collection), np.int64)
        np.add.at(
            duplicate_masks,
            string_idx,
            (doc_ids[string_idx] > min_doc_ids) << positions,
        )
        return duplicate_masks

    def spans(self, occurrences: pa.Table, duplicates: pa.Table) -> pa.Table:
        """Merge the duplicate windows of each text in a shard into maximal spans."""
        fields = ("use_doc", "use_version", "use_start", "use_windows", "use_form")
        doc_ids, versions, starts, n_windows, fragment_ids = unpack_fields(
            occurrences, *fields
        )
        duplicate_ids, duplicate_masks = unpack_fields(duplicates, "number", "lost")
        mask_by_fragment = np.append(
            np.zeros(fragment_ids.max(initial=0) + 1, np.int64), -1
        )
        mask_by_fragment[duplicate_ids] = duplicate_masks
        masks = mask_by_fragment[fragment_ids] & ((1 << n_windows.astype(np.int64)) - 1)
        order = np.lexsort((starts, versions, doc_ids))
        duplicate_idx = order[masks[order] != 0]
        doc_ids, versions, starts, masks = (
            values[duplicate_idx] for values in (doc_ids, versions, starts, masks)
        )

        # A fragment has at most min_length windows, so its duplicate windows always form one contiguous span.
        span_starts = starts.astype(np.int64) + np.bitwise_count((masks & -masks) - 1)
        span_ends = starts.astype(np.int64) + np.frexp(masks)[1] - 1 + self.min_length
        is_new_span = is_run_start(doc_ids, versions)
        is_new_span[1:] |= span_starts[1:] > span_ends[:-1]
        doc_ids, versions = doc_ids[is_new_span], versions[is_new_span]
        text_starts, n_spans = runs(doc_ids, versions)
        spans = values_to_list_array(
            to_struct_array(
                start=span_starts[is_new_span], end=span_ends[np.roll(is_new_span, -1)]
            ),
            n_spans,
        )
        return pa.table(
            {
                "doc_id": doc_ids[text_starts],
                "version": versions[text_starts],
                "spans": spans,
            }
        )


def with_repeated_spans(
    docs: DataFrame,
    min_length: int = 50,
    column: str = "repeated",
    crowded_from: int = 20_000,
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Add or replace ``column`` with the maximal UTF-8 byte ranges ``[start, end)`` of ``text`` that are covered by
    substrings of ``min_length`` bytes which also occur in a document with a smaller ``doc_id``.

    Substrings are matched against the original input and never cross document boundaries. Null or short texts have no
    spans. Rows with a null ``doc_id`` are excluded from matching, and rows that share a ``doc_id`` are not matched
    against each other. All rows and all other columns are preserved. ``crowded_from`` (the hot anchor threshold) and
    ``shard_bytes`` affect performance only, not the result.
    """
    version = xxhash64("text")
    texts = docs.select(col("doc_id").cast("long"), "text", version.alias("version"))
    shards = ShardedCorpus.of_size(
        texts.filter(f"doc_id IS NOT NULL AND octet_length(text) >= {min_length}"),
        shard_bytes,
    )
    search = _RepeatSearch(min_length, crowded_from)

    counts = shards.count_keys(search.anchors, at_least=2)
    extracted = shards.apply_with(
        counts,
        lambda shard, shard_counts: search.cut(shard, shard_counts),
        _FRAGMENT_SCHEMA,
    )
    observation = Observation()
    with configured(docs.sparkSession, _SMALL_ROW_GROUP_OPTIONS):
        fragments = materialize_compressed(
            extracted.observe(observation, expr("nvl(sum(size(key)), 0) AS n_forms"))
        )
    release(counts)

    # More of each shard's anchors recur as the corpus grows, so derive the bucket count from the shuffle volume.
    n_buckets = max(
        shards.count, ceil(observation.get["n_forms"] * min_length / shard_bytes)
    )
    bucketed = fragments.select(
        "address", "number", "key", "owner", "content"
    ).mapInArrow(
        lambda batches: search.send(batches, n_buckets),
        "address long, key array<int>, owner array<long>, content array<binary>, sender array<long>, number array<int>",
    )
    duplicates = bucketed.groupBy("address").applyInArrow(
        lambda bucket: search.judge(bucket),
        "address long, number array<int>, lost array<long>",
    )
    occurrences = fragments.drop("number", "key", "owner", "content").groupBy("address")
    spans_by_shard = occurrences.cogroup(duplicates.groupBy("address")).applyInArrow(
        lambda shard_occurrences, shard_duplicates: search.spans(
            shard_occurrences, shard_duplicates
        ),
        f"doc_id long, version long, spans {SPANS_TYPE}",
    )
    # Deduplicate: a heavily repeated row is spread over many shards, and each of them emits the same spans for it.
    with configured(docs.sparkSession, _SMALL_ARROW_BATCH_CONF):
        spans_df = materialize_compressed(spans_by_shard.distinct())
    release(fragments)

    base_df = docs.drop(column)
    join_condition = (base_df["doc_id"] == spans_df["doc_id"]) & (
        xxhash64(base_df["text"]) == spans_df["version"]
    )
    repeated_spans = coalesce(spans_df["spans"], array().cast(SPANS_TYPE))
    return base_df.join(spans_df, join_condition, "left").select(
        base_df["*"], repeated_spans.alias(column)
    )


def _iter_uncovered_segments(texts: pa.Array, spans: pa.Array) -> Iterator[list[bytes]]:
    starts, ends = (field.to_numpy().tolist() for field in spans.flatten().flatten())
    bounds = sizes_to_offsets(spans.value_lengths().to_numpy()).tolist()
    for row, text in enumerate(texts.cast(pa.binary()).fill_null(b"")):
        row_slice, content = slice(bounds[row], bounds[row + 1]), text.as_py()
        yield [
            content[start:end]
            for start, end in zip(
                [0, *ends[row_slice]], [*starts[row_slice], None], strict=True
            )
        ]


def remove_spans_as_bytes(text: Column | str, spans: Column | str) -> Column:
    """Remove ``spans`` from ``text`` and concatenate the remaining bytes. A null text yields empty bytes."""

    def remove_spans(texts: pa.Array, ranges: pa.Array) -> pa.Array:
        return pa.array(
            map(b"".join, _iter_uncovered_segments(texts, ranges)), pa.binary()
        )

    return arrow_udf(remove_spans, "binary")(text, spans)


def remove_spans_as_text(text: Column | str, spans: Column | str) -> Column:
    """Like ``remove_spans_as_bytes``, but return valid text by dropping partly covered characters. Null stays null."""

    def remove_spans(texts: pa.Array, ranges: pa.Array) -> pa.Array:
        cleaned = [
            "".join(segment.decode(errors="ignore") for segment in segments)
            for segments in _iter_uncovered_segments(texts, ranges)
        ]
        return pa.array(
            cleaned, pa.string(), mask=texts.is_null().to_numpy(zero_copy_only=False)
        )

    return arrow_udf(remove_spans, "string")(text, spans)
