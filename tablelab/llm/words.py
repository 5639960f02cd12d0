"""Splitting whole texts into words inside Arrow batches.

A word is a run of characters other than the ASCII white space (space and U+0009 to U+000D).
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes of text that are worked on at a time; a longer text is one slice of its own.
SLICE_BYTES = 4 << 20


def text_slices(
    batches: Iterator[pa.RecordBatch], text_col: str, limit: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """The rows of ``batches`` in order, in slices of about ``limit`` bytes of text.

    The column may also hold arrays of 32-bit integers.
    """
    for batch in batches:
        column = batch[text_col]
        lists = pa.types.is_list(column.type)
        sizes = pc.multiply(pc.list_value_length(column), 4) if lists else pc.binary_length(column)
        sizes = pc.fill_null(sizes, 0).to_numpy(zero_copy_only=False)
        part = np.cumsum(sizes, dtype=np.int64) // limit
        cuts = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), batch.num_rows]
        for start, end in zip(cuts, cuts[1:]):
            if end > start:
                yield batch.slice(start, end - start)


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """All words of ``texts`` in one array, and where each text's words start in it.

    The second array has one more entry, the number of words. A null text has no words.
    """
    lists = pc.ascii_split_whitespace(pc.fill_null(texts, ""))
    words = lists.flatten()
    filled = pc.greater(pc.binary_length(words), 0)
    before = np.concatenate(([0], np.cumsum(filled.to_numpy(zero_copy_only=False))))
    offsets = lists.offsets.to_numpy()
    return words.filter(filled), before[offsets - offsets[0]]


def text_numbers(starts: np.ndarray) -> np.ndarray:
    """For each word, the number of its text."""
    return np.repeat(np.arange(len(starts) - 1), np.diff(starts))
