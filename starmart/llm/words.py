"""Splitting many texts into words at once, on Arrow's buffers.

A text's bytes are first mapped one by one: A to Z become small letters, and
bytes that end a word become blanks. All bytes of a character outside ASCII
are 128 or more, so whole characters stay or go.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

PART_BYTES = 8_000_000  # texts that are split together; a longer one is alone

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A") : ord("Z") + 1] += 32


def _only(*kept: tuple[str, str]) -> np.ndarray:
    """A byte map that keeps some ranges of ASCII (besides letters, and all other characters)."""
    stays = np.arange(256) >= 128
    for first, last in [("A", "Z"), ("a", "z"), *kept]:
        stays[ord(first) : ord(last) + 1] = True
    return np.where(stays, _LOWER, np.uint8(32))


ANY = _LOWER  # words end at ASCII white space only
LETTERS = _only()
LETTERS_AND_DIGITS = _only(("0", "9"))


def parts(batches: Iterator[pa.RecordBatch], column: str = "text", most: int = PART_BYTES) -> Iterator[pa.RecordBatch]:
    """The rows of all batches in parts of about ``most`` bytes of a text column; there are no empty parts."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch[column]), 0).to_numpy(zero_copy_only=False)
        number = np.cumsum(sizes, dtype=np.int64) // most
        edges = [0, *(np.flatnonzero(np.diff(number)) + 1).tolist(), batch.num_rows]
        for start, end in zip(edges, edges[1:], strict=False):
            if end > start:
                yield batch.slice(start, end - start)


def split_words(texts: pa.Array, byte_map: np.ndarray) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """For every word of some texts: the number of its text and its place among the distinct words; and these words.

    A NULL has no words.
    """
    texts = pc.fill_null(texts.cast(pa.string()), "")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int32)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]]
    mapped = [None, pa.py_buffer(offsets - offsets[0]), pa.py_buffer(byte_map[data])]
    split = pc.ascii_split_whitespace(pa.Array.from_buffers(pa.string(), len(texts), mapped))
    owner = np.repeat(np.arange(len(texts)), pc.list_value_length(split).to_numpy())
    words = split.flatten()
    there = pc.greater(pc.binary_length(words), 0)  # blanks at either end leave an empty word
    coded = words.filter(there).dictionary_encode()
    return owner[there.to_numpy(zero_copy_only=False)], coded.indices.to_numpy(), coded.dictionary
