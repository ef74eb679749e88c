"""Words of a column of texts as flat Arrow and numpy arrays.

A batch of texts is cut into words once, in native code, and every distinct
word is handled once per batch; per-word Python work is then small even on
very large corpora. Only the six ASCII white-space characters separate words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes of text that are split at once; one longer text is handled alone.
SLICE_BYTES = 16 << 20

#: Lower-cases A-Z and leaves every other byte as it is.
LOWER_ASCII = np.arange(256, dtype=np.uint8)
LOWER_ASCII[65:91] += 32


def slices(batch: pa.RecordBatch, column: str, limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Parts of ``batch`` with at most ``limit`` bytes in ``column``, or one row."""
    sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
    ends = np.cumsum(sizes, dtype=np.int64)
    start = 0
    while start < len(sizes):
        before = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, before + limit, side="right")))
        yield batch.slice(start, stop - start)
        start = stop


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts in a row, and the offset where each begins; null is empty."""
    texts = pc.fill_null(texts.cast(pa.string()), "")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int32)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8)[offsets[0]:offsets[-1]] if data else np.zeros(0, np.uint8)
    return data, offsets - offsets[0]


def recode(texts: pa.Array, table: np.ndarray) -> pa.Array:
    """Replace every byte by its entry in ``table``, which must map non-ASCII bytes to themselves."""
    data, offsets = text_bytes(texts)
    return pa.StringArray.from_buffers(len(texts), pa.py_buffer(offsets), pa.py_buffer(table[data]))


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """All words of all texts in order, and the position of each text's first word (one more at the end)."""
    lists = pc.ascii_split_whitespace(pc.fill_null(texts.cast(pa.string()), ""))
    bounds = lists.offsets.to_numpy().astype(np.int64)
    words = lists.flatten()
    filled = pc.greater(pc.binary_length(words), 0)
    kept = filled.to_numpy(zero_copy_only=False)
    if not kept.all():
        bounds = np.concatenate([[0], np.cumsum(kept)])[bounds]
        words = words.filter(filled)
    return words, bounds


def distinct_words(words: pa.Array) -> tuple[np.ndarray, list[str]]:
    """The number of each word in the list of distinct words, and that list."""
    coded = words.dictionary_encode()
    return coded.indices.to_numpy(zero_copy_only=False), coded.dictionary.to_numpy(zero_copy_only=False).tolist()


def sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sum of ``values`` between each bound and the next."""
    total = np.concatenate([[0], np.cumsum(values)])
    return total[bounds[1:]] - total[bounds[:-1]]


def gather(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Positions of consecutive runs: for each pair, ``start, start + 1, ...`` over its length."""
    ends = np.cumsum(lengths)
    total = int(ends[-1]) if len(ends) else 0
    return np.repeat(starts - (ends - lengths), lengths) + np.arange(total)
