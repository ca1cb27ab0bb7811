"""Token ids stored as flat binary files that a training job can memory-map.

Documents are sorted by ascending ``doc_id`` and split into *parts*. Each has three headerless little-endian files:

* ``<name>.tokens``: the concatenated token ids, as uint16, or uint32 if the vocabulary requires it;
* ``<name>.offsets``: the uint64 start offset of each document in that file, followed by the end offset of the last;
* ``<name>.doc_ids``: the int64 document ids. Documents with a null id come last and have no entry.

The Parquet table ``manifest`` lists each part with its ``base``, the total token count of all preceding parts. Only
files listed in the manifest are read, so orphaned files from failed tasks are ignored. ``layout.json`` records the
number of bytes per token id.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from contextlib import ExitStack
from dataclasses import dataclass
from itertools import chain
from math import ceil
from typing import NamedTuple
from urllib.parse import quote
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem, LocalFileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    expr,
    lit,
    make_valid_utf8,
    xxhash64,
)

from ledgerwatch.errors import InvalidInputError, MissingInputError
from ledgerwatch.functions.arrays import values_to_list_array
from ledgerwatch.llm.shards import materialize_compressed
from ledgerwatch.llm.text import (
    ROW_BYTES,
    from_byte_buffer,
    slice_by_size,
    slice_by_text_bytes,
)
from ledgerwatch.llm.token_ids import TextEncoder
from ledgerwatch.operators.running import (
    Reach,
    RunningAggregate,
    with_running_aggregates,
)
from ledgerwatch.operators.slices import SliceBoundaries
from ledgerwatch.session import broadcast_model, get_task_count
from ledgerwatch.sources.location import Location
from ledgerwatch.sources.scratch import release

# Target bytes of input text per part. Parts shrink to as little as 1/16 of this if cores would otherwise be idle.
PART_BYTES = 2**25

_BATCH_TOKENS = 2**20
_FILE_EXTENSIONS = ("tokens", "offsets", "doc_ids")
_LAYOUT, _MANIFEST = "layout.json", "manifest"
_DOCUMENT_COLUMNS = ["doc_id", "start", "n_tokens", "ids"]
_MANIFEST_SCHEMA = "part int, name string, n_documents long, n_tokens long"


def _resolve_filesystem(uri: str) -> tuple[FileSystem, str]:
    return FileSystem.from_uri(quote(uri, safe=":/@").replace("s3a://", "s3://", 1))


def _open(uri: str) -> pa.NativeFile:
    """Memory-map a local file, or open a remote file for range reads."""
    fs, path = _resolve_filesystem(uri)
    return (
        pa.memory_map(path)
        if isinstance(fs, LocalFileSystem)
        else fs.open_input_file(path)
    )


def _read_array_slice(
    file: pa.NativeFile, dtype: str, start: int, stop: int
) -> np.ndarray:
    """Read elements ``start:stop``, clamped to the file size. Zero-copy for memory-mapped files."""
    itemsize = np.dtype(dtype).itemsize
    start, stop = (min(index * itemsize, file.size()) for index in (start, stop))
    file.seek(start)
    return np.frombuffer(file.read_buffer(stop - start), dtype)


def _range_partition_docs(
    docs: DataFrame, part_bytes: int, scratch_tables: list[DataFrame]
) -> DataFrame:
    """Sort the texts into one partition per part. Encoding runs afterwards, so tokens are never shuffled or staged."""
    texts = docs.select(col("doc_id").cast("long"), "text")
    size = expr("sum(nvl(octet_length(text), 0) + 16L) AS size")
    sizes_by_id = texts.groupBy("doc_id").agg(size, expr("count(*) AS n"))
    total_bytes, max_duplicate_bytes = sizes_by_id.selectExpr(
        "nvl(sum(size), 1)", "nvl(max(IF(n > 1, size, 0)), 0)"
    ).first()
    n_parts = max(
        ceil(total_bytes / part_bytes),
        min(get_task_count(docs.sparkSession), ceil(16 * total_bytes / part_bytes)),
    )
    tiebreaker = lit(0)
    if max_duplicate_bytes > part_bytes / 16:
        # A materialized row's position is stable across retries. As the last sort key, it splits up skewed duplicates.
        scratch_tables.append(texts := materialize_compressed(texts))
        tiebreaker = xxhash64("_metadata.file_name", "_metadata.row_index")
    sort_keys = [asc_nulls_last("doc_id"), "digest", "place"]
    partitioned = texts.withColumns(
        {"digest": xxhash64("text"), "place": tiebreaker}
    ).repartitionByRange(n_parts, *sort_keys)
    return partitioned.sortWithinPartitions(*sort_keys).select(
        "doc_id", make_valid_utf8("text").alias("text")
    )


class _EncodedBatch(NamedTuple):
    doc_ids: pa.Array
    ids: np.ndarray
    sizes: np.ndarray


def _write_part(
    batches: Iterator[_EncodedBatch], folder: str
) -> Iterator[pa.RecordBatch]:
    """Stream a partition to files named uniquely per task attempt, and yield its manifest row."""
    first_batch = next(batches, None)
    if first_batch is None:
        return
    (fs, path), partition_id = (
        _resolve_filesystem(folder),
        TaskContext.get().partitionId(),
    )
    name = f"part-{partition_id:07d}-{uuid4().hex[:12]}"
    n_documents = 0
    n_tokens = 0
    with ExitStack() as stack:
        tokens, offsets, doc_ids = (
            stack.enter_context(fs.open_output_stream(f"{path}/{name}.{ext}"))
            for ext in _FILE_EXTENSIONS
        )
        offsets.write(np.zeros(1, "<u8"))
        for batch in chain([first_batch], batches):
            tokens.write(batch.ids)
            offsets.write((n_tokens + np.cumsum(batch.sizes)).astype("<u8"))
            doc_ids.write(batch.doc_ids.drop_null().to_numpy().astype("<i8"))
            n_documents, n_tokens = n_documents + len(batch.sizes), n_tokens + len(
                batch.ids
            )
    counts = {"n_documents": [n_documents], "n_tokens": [n_tokens]}
    yield pa.record_batch(
        {"part": np.array([partition_id], np.int32), "name": [name], **counts}
    )


def _read_part(
    folder: str, part: dict, width: int, packed: bool
) -> Iterator[pa.RecordBatch]:
    with ExitStack() as stack:
        tokens, offsets, doc_ids = (
            stack.enter_context(_open(f"{folder}/{part['name']}.{ext}"))
            for ext in _FILE_EXTENSIONS
        )
        if (tokens.size(), offsets.size()) != (
            width * part["n_tokens"],
            8 * (part["n_documents"] + 1),
        ):
            raise InvalidInputError(
                f"{folder}/{part['name']} has not the size that the manifest gives it"
            )
        doc_offsets = _read_array_slice(offsets, "<i8", 0, part["n_documents"] + 1)
        for rows in slice_by_size(np.diff(doc_offsets) + ROW_BYTES // 4, _BATCH_TOKENS):
            batch_offsets = doc_offsets[rows.start : rows.stop + 1]
            ids, sizes = _read_array_slice(
                tokens, f"<u{width}", batch_offsets[0], batch_offsets[-1]
            ), np.diff(batch_offsets)
            non_null_doc_ids = pa.array(
                _read_array_slice(doc_ids, "<i8", rows.start, rows.stop)
            )
            if packed:
                ids_column = from_byte_buffer(
                    ids.astype("<u4"), 4 * (batch_offsets - batch_offsets[0])
                )
            else:
                ids_column = values_to_list_array(ids.astype(np.int64), sizes)
            doc_id = pa.concat_arrays(
                [
                    non_null_doc_ids,
                    pa.nulls(len(sizes) - len(non_null_doc_ids), pa.int64()),
                ]
            )
            yield pa.record_batch(
                [doc_id, part["base"] + batch_offsets[:-1], sizes, ids_column],
                _DOCUMENT_COLUMNS,
            )


@dataclass(frozen=True)
class TokenFiles:
    """A folder of token files with ``width`` bytes per token id."""

    folder: Location
    width: int

    @classmethod
    def open(cls, folder: Location) -> TokenFiles:
        """Open a folder created by ``write``."""
        if not (folder / _LAYOUT).exists():
            raise MissingInputError(f"no token files at {folder}")
        return cls(folder, json.loads((folder / _LAYOUT).read_text())["bytes_per_id"])

    @classmethod
    def write(
        cls,
        docs: DataFrame,
        encoder: TextEncoder,
        end_id: int,
        folder: Location,
        part_bytes: int = PART_BYTES,
    ) -> TokenFiles:
        """Encode each ``text``, append ``end_id``, and write the ids to a new folder accessible to all executors.

        A null or empty text produces only the end id, and invalid UTF-8 is replaced with U+FFFD. Texts are never
        truncated or split. Every row is written: rows with the same ``doc_id`` are adjacent, in a deterministic order,
        and rows with a null ``doc_id`` come last. Empty input produces an empty manifest. Other columns are ignored.
        """
        if folder.exists():
            raise InvalidInputError(
                f"{folder} exists already; token files are never overwritten"
            )
        width = 2 if max(encoder.largest_id, end_id) < 2**16 else 4
        encoder_bc = broadcast_model(docs.sparkSession, encoder)

        def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[_EncodedBatch]:
            for rows in (
                batch[row_slice]
                for batch in batches
                for row_slice in slice_by_text_bytes(batch["text"])
            ):
                ids, offsets = encoder_bc.value.encode(rows["text"])
                terminated_ids = np.insert(
                    ids.astype(f"<u{width}"), offsets[1:], end_id
                )
                yield _EncodedBatch(
                    rows["doc_id"], terminated_ids, np.diff(offsets) + 1
                )

        scratch_tables = []
        with folder.publishing() as staging:
            staging.make_folder()
            staging_uri = staging.uri
            partitioned = _range_partition_docs(docs, part_bytes, scratch_tables)
            parts = materialize_compressed(
                partitioned.mapInArrow(
                    lambda batches: _write_part(encode(batches), staging_uri),
                    _MANIFEST_SCHEMA,
                )
            )
            prefix_sum = RunningAggregate("sum", "n_tokens", Reach.BEFORE)
            manifest_df = with_running_aggregates(
                parts, SliceBoundaries.sample(parts, [], ["part"]), base=prefix_sum
            )
            manifest_df.fillna({"base": 0}).write.parquet((staging / _MANIFEST).path)
            (staging / _LAYOUT).write_text(
                json.dumps({"bytes_per_id": width, "end_id": end_id})
            )
        release(*scratch_tables, parts)
        encoder_bc.destroy()
        return cls(folder, width)

    def manifest(self) -> DataFrame:
        """Return ``name``, ``n_documents``, ``n_tokens`` and ``base`` for each ``part``, numbered in document order."""
        return self.folder.spark.read.schema(f"{_MANIFEST_SCHEMA}, base long").parquet(
            (self.folder / _MANIFEST).path
        )

    def documents(self, packed: bool = False) -> DataFrame:
        """Read each document's ``doc_id``, ``start`` (its global token offset), ``n_tokens`` and ``ids``.

        ``ids`` is an array column or, if ``packed``, a binary column of little-endian uint32 values.
        """
        folder = self.folder.uri
        width = self.width
        parts = self.manifest()

        def read_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for part in chain.from_iterable(batch.to_pylist() for batch in batches):
                yield from _read_part(folder, part, width, packed)

        schema = f"doc_id long, start long, n_tokens long, ids {'binary' if packed else 'array<long>'}"
        return parts.repartitionById(max(parts.count(), 1), "part").mapInArrow(
            read_parts, schema
        )
