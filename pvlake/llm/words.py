"""Words and five-word shingles of whole texts, as flat numpy arrays.

Words are runs of characters other than the six ASCII white-space characters.
A batch of texts is split and dictionary-encoded by Arrow, so Python touches
each distinct word once per batch, not each occurrence.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

SHINGLE_WORDS = 5
PART_BYTES = 4 << 20
_MIX = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))


def mix64(x: np.ndarray) -> np.ndarray:
    """A bijective 64-bit finaliser, so that nearby inputs give unrelated values."""
    x = (x ^ (x >> np.uint64(30))) * _MIX[0]
    x = (x ^ (x >> np.uint64(27))) * _MIX[1]
    return x ^ (x >> np.uint64(31))


def text_parts(batches: Iterator[pa.RecordBatch], column: int) -> Iterator[pa.RecordBatch]:
    """The batches in parts whose texts take about 4 MB at most, a longer text alone.

    Work on a text takes many times its size in memory, so the parts bound what a
    task needs.  At its end, what Arrow still holds goes back to the system, as the
    Python process lives on for other tasks.
    """
    for batch in batches:
        ends = np.cumsum(pc.binary_length(batch.column(column)).fill_null(0).to_numpy(zero_copy_only=False), dtype=np.int64)
        low, done = 0, 0
        while low < batch.num_rows:
            high = max(low + 1, int(np.searchsorted(ends, done + PART_BYTES, side="right")))
            yield batch.slice(low, high - low)
            low, done = high, int(ends[high - 1])
    pa.default_memory_pool().release_unused()


def coded_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """(offsets, codes, vocabulary): text i has words ``vocabulary[c] for c in codes[offsets[i]:offsets[i + 1]]``.

    A null text has no words.
    """
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    lists = pc.ascii_split_whitespace(pc.fill_null(texts.cast(pa.large_string()), ""))
    ends = np.asarray(lists.offsets).astype(np.int64)
    flat = lists.values.slice(ends[0], ends[-1] - ends[0]).dictionary_encode()
    codes, ends = np.asarray(flat.indices), ends - ends[0]
    empty = pc.index(flat.dictionary, "").as_py()
    if empty >= 0:  # white space at either end of a text
        full = codes != empty
        ends = np.concatenate(([0], np.cumsum(full)))[ends]
        codes = codes[full]
    return ends, codes, flat.dictionary


def split_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, list[str]]:
    """As :func:`coded_words`, with the vocabulary as Python strings."""
    offsets, codes, vocabulary = coded_words(texts)
    return offsets, codes, vocabulary.to_pylist()


def hash_words(vocabulary: list[str]) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64, len(vocabulary))


def window_hashes(offsets: np.ndarray, hashes: np.ndarray, size: int = SHINGLE_WORDS) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every ``size``-word window, as (offsets, hashes) per text.

    A text of one to ``size - 1`` words has a single window that holds all of
    them; a text without words has none.
    """
    n, total = np.diff(offsets), len(hashes)
    keys = mix64(np.arange(1, size + 1, dtype=np.uint64)) | np.uint64(1)
    sums = np.zeros(total, np.uint64)
    for k in range(size):
        sums[:total - k] += hashes[k:] * keys[k]
    starts = np.repeat(offsets[1:], n) - np.arange(total) >= size
    for i in np.flatnonzero((n > 0) & (n < size)):
        starts[offsets[i]] = True
        sums[offsets[i]] = (hashes[offsets[i]:offsets[i + 1]] * keys[:n[i]]).sum()
    windows = np.where(n >= size, n - size + 1, np.minimum(n, 1))
    return np.concatenate(([0], np.cumsum(windows))), mix64(sums[starts])


def shingle_sets(texts: pa.Array, size: int = SHINGLE_WORDS) -> tuple[np.ndarray, np.ndarray]:
    """(offsets, hashes): each text's distinct shingles in ascending order of hash."""
    offsets, codes, vocabulary = split_words(texts)
    ends, hashes = window_hashes(offsets, hash_words(vocabulary)[codes], size)
    owner = np.repeat(np.arange(len(ends) - 1), np.diff(ends))
    order = np.lexsort((hashes, owner))
    owner, hashes = owner[order], hashes[order]
    first = np.ones(len(hashes), bool)
    first[1:] = (owner[1:] != owner[:-1]) | (hashes[1:] != hashes[:-1])
    counts = np.bincount(owner[first], minlength=len(ends) - 1)
    return np.concatenate(([0], np.cumsum(counts))), hashes[first]
