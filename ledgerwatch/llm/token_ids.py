"""Encoding of whole texts to token ids, using a tokenizer file from the ``tokenizers`` library."""

import os
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from ledgerwatch.errors import InvalidInputError, MissingInputError
from ledgerwatch.functions.arrays import values_to_list_array
from ledgerwatch.llm.text import WordBatch, sizes_to_offsets, slice_by_text_bytes

# A worker clears its word cache once the cache exceeds this size.
MEMORY_BYTES = 2**26

# Detects tokenizers that mark or preserve whitespace: they encode this text differently whole than word by word.
_PROBE_TEXT = " It's  two\twords, 12 3\r\n\nor more . "


def resolve_tokenizer_path(path: str | None, default_name: str) -> Path:
    """Return ``path`` if given, otherwise ``default_name`` under TOKENIZER_DIR. The file must exist."""
    if not path and "TOKENIZER_DIR" not in os.environ:
        raise MissingInputError(
            f"name a tokenizer file, or set TOKENIZER_DIR to the folder that holds {default_name}"
        )
    resolved = Path(path or Path(os.environ["TOKENIZER_DIR"], default_name))
    if not resolved.is_file():
        raise MissingInputError(f"tokenizer file not found: {resolved}")
    return resolved


class TextEncoder:
    """Encodes text to the same ids as the ``tokenizers`` library, without special tokens, truncation or padding.

    ``by_word`` is for tokenizers that split on whitespace and discard it. Each distinct word is then encoded once per
    worker and cached, which is several times faster.
    """

    def __init__(self, definition: str, by_word: bool = False):
        self.definition = definition
        self.by_word = by_word
        self._forget()
        tokenizer = self._load()
        self.largest_id = max(tokenizer.get_vocab().values())
        word_encoding = tokenizer.encode(
            _PROBE_TEXT.split(), is_pretokenized=True, add_special_tokens=False
        )
        if (
            by_word
            and word_encoding.ids
            != tokenizer.encode(_PROBE_TEXT, add_special_tokens=False).ids
        ):
            raise InvalidInputError(
                "this tokenizer encodes white space, so it cannot be applied word by word"
            )

    def _load(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self.definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    def _forget(self) -> None:
        self._words, self._ids = pa.array([], pa.string()), pa.array(
            [], pa.list_(pa.uint32())
        )

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        return self._load()

    def _ids_of_new(self, words: pa.Array) -> pa.ListArray:
        encoded = self._tokenizer.encode(
            words.to_pylist(), is_pretokenized=True, add_special_tokens=False
        )
        sizes = np.bincount(np.array(encoded.word_ids, np.intp), minlength=len(words))
        return values_to_list_array(np.array(encoded.ids, np.uint32), sizes)

    def _ids_of(self, words: pa.Array) -> pa.ListArray:
        if self._words.nbytes + self._ids.nbytes > MEMORY_BYTES:
            self._forget()
        # Look up the cached words in the batch, rather than the reverse, to keep the hash table small.
        batch_indices = pc.index_in(self._words, words).fill_null(-1).to_numpy()
        cache_indices = np.full(len(words), -1)
        cache_indices[batch_indices[batch_indices >= 0]] = np.flatnonzero(
            batch_indices >= 0
        )
        new_words = words.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._words) + np.arange(len(new_words))
        self._ids = pa.concat_arrays(
            [
                self._ids,
                *[
                    self._ids_of_new(new_words[rows])
                    for rows in slice_by_text_bytes(new_words)
                ],
            ]
        )
        self._words = pa.concat_arrays([self._words, new_words])
        return self._ids.take(cache_indices)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and their ``len(texts) + 1`` offsets. Null texts are treated as empty."""
        texts = texts.cast(pa.string()).fill_null("")
        if not self.by_word:
            ids = [
                self._tokenizer.encode(text, add_special_tokens=False).ids
                for text in texts.to_pylist()
            ]
            id_lists = pa.array(ids, pa.list_(pa.uint32()))
            return id_lists.flatten().to_numpy(), sizes_to_offsets(
                id_lists.value_lengths().to_numpy()
            )
        words = WordBatch.of(texts)
        id_lists = self._ids_of(words.spellings).take(words.codes)
        return (
            id_lists.flatten().to_numpy(),
            sizes_to_offsets(id_lists.value_lengths().to_numpy())[
                sizes_to_offsets(words.counts())
            ],
        )
