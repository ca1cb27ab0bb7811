"""Words and hashes of whole batches of texts, for code that runs inside tasks."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

BATCH_BYTES = 2**21

# What a row counts for besides its text, so that a batch of very short texts is bounded too.
ROW_BYTES = 512

_HASH_MULTIPLIER = 0x9E3779B97F4A7C15


def flat(column: pa.Array | pa.ChunkedArray) -> pa.Array:
    """A column as one array."""
    return column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column


def to_byte_buffer(texts: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts in a row, and the offsets at which each starts and the last ends. Null is empty."""
    texts = flat(texts).cast(pa.large_binary()).fill_null(b"")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(texts.buffers()[2] or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def from_byte_buffer(content: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    """Bytes cut at ``offsets``: the inverse of ``bytes_of``."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(content)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Where each of some consecutive ranges starts, and where the last ends."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def concat_ranges(sizes: np.ndarray) -> np.ndarray:
    """The numbers from 0 up to each size, one range after the other."""
    offsets = sizes_to_offsets(sizes)
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], sizes)


def is_run_start(*columns: np.ndarray) -> np.ndarray:
    """Whether each row is the first or differs from the one before it."""
    starts = np.zeros(len(columns[0]), dtype=bool)
    starts[:1] = True
    for values in columns:
        starts[1:] |= values[1:] != values[:-1]
    return starts


def runs(*columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The start and the length of each run of equal rows."""
    starts = np.flatnonzero(is_run_start(*columns))
    return starts, np.diff(starts, append=len(columns[0]))


def slice_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Consecutive ranges of rows whose sizes add up to at most ``limit`` plus that of one row."""
    starts, _ = runs((np.cumsum(sizes) - sizes) // limit)
    return (slice(*bounds) for bounds in pairwise([*starts.tolist(), len(sizes)]))


def slice_by_text_bytes(
    texts: pa.Array | pa.ChunkedArray, limit: int = BATCH_BYTES
) -> Iterator[slice]:
    """Consecutive ranges of rows with about ``limit`` bytes of text. A text is never cut."""
    return slice_by_size(
        flat(pc.binary_length(texts).fill_null(0)).to_numpy() + ROW_BYTES, limit
    )


def make_text_udf(
    compute: Callable[[pa.Array], pa.Array], result_type: str
) -> Callable[[Column | str], Column]:
    """A column function that gives ``compute`` bounded batches of texts, with the empty text for null."""

    def apply(texts: pa.Array) -> pa.Array:
        texts = texts.fill_null("")
        return pa.concat_arrays(
            [compute(texts[rows]) for rows in slice_by_text_bytes(texts)]
        )

    return arrow_udf(apply, result_type)


def to_struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    """Equally long arrays as one struct column."""
    return pa.record_batch(fields).to_struct_array()


def hash_strings(strings: pa.Array) -> np.ndarray:
    """A 64-bit hash of each string, the same in every process."""
    encoded = strings.cast(pa.binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, encoded), np.uint64, len(encoded))


def mix64(values: np.ndarray) -> np.ndarray:
    """A one-to-one mapping of unsigned 64-bit numbers in which every bit depends on all."""
    values = values ^ (values >> 32)
    values *= np.uint64(_HASH_MULTIPLIER)
    values ^= values >> 29
    values *= np.uint64(_HASH_MULTIPLIER)
    values ^= values >> 32
    return values


def rolling_hashes(values: np.ndarray, width: int) -> np.ndarray:
    """A hash of every ``width`` consecutive unsigned 64-bit numbers, in a logarithmic number of passes."""
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        head = values[:-step] * np.uint64(_HASH_MULTIPLIER + 2 * covered)
        head ^= head >> 31
        head += values[step:]
        values, covered = head, covered + step
    return mix64(values)


@dataclass(frozen=True)
class WordBatch:
    """The words of a batch of texts, in order: each one's code in ``spellings``, and the row that it comes from."""

    spellings: pa.Array
    codes: np.ndarray
    rows: np.ndarray
    n_texts: int

    @classmethod
    def of(
        cls, texts: pa.Array | pa.ChunkedArray, lower_case: bool = False
    ) -> WordBatch:
        """Split at ASCII white space, after lowering A to Z if asked. A null text has no words."""
        texts = flat(texts).fill_null("")
        parts = pc.ascii_split_whitespace(
            pc.ascii_lower(texts) if lower_case else texts
        )
        words = parts.flatten()
        is_word = pc.binary_length(words).to_numpy() > 0
        encoded = words.filter(is_word).dictionary_encode()
        rows = np.repeat(
            np.arange(len(texts), dtype=np.int32), parts.value_lengths().to_numpy()
        )
        return cls(
            encoded.dictionary, encoded.indices.to_numpy(), rows[is_word], len(texts)
        )

    def counts(self, chosen: np.ndarray | slice = slice(None)) -> np.ndarray:
        """The number of words, or of ``chosen`` words, in each text."""
        return np.bincount(self.rows[chosen], minlength=self.n_texts)

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word."""
        return hash_strings(self.spellings)[self.codes]
