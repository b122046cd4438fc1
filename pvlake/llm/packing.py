"""Token sequences of fixed capacity, filled by bounded-space best-fit.

Documents are tokenised word by word with a cache, cut only where they exceed
the capacity, and placed one at a time: each piece goes to the open sequence
that it fills best.  Only a fixed number of sequences is open at once; when
another is needed, the fullest one closes.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pvlake.llm.storage import read_table, stored, with_fields
from pvlake.llm.words import coded_words, text_parts

CAPACITY = 2048
OPEN_SEQUENCES = 1024
SEQUENCES_PER_TASK = 8192
END = 0
_CACHED_WORDS = 400_000  # about 100 MB


class WordTokens:
    """Token ids of words, remembered in one flat array.

    The vocabulary must ignore case, treat white space only as a separator and
    split letters from punctuation.  A text's ids are then those of its words in
    a row, and a word's final comma or full stop can be looked up on its own.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True  # a text that spells a special token is still text
        self.clear()

    def clear(self) -> None:
        self.known: dict[str, int] = {"": 1}
        # Entry 0 is the end of a document, entry 1 is empty.
        self.ids, self.starts = np.array([END], np.uint32), np.array([0, 1, 1], np.int64)

    def entries(self, words: list[str]) -> np.ndarray:
        """The cache entry of each of these distinct words."""
        if len(self.known) + len(words) > max(_CACHED_WORDS, len(words) + 10):
            self.clear()
        new = [w for w in words if w not in self.known]
        coded = [e.ids for e in self.tokenizer.encode_batch_fast(new, add_special_tokens=False)]
        lengths = np.fromiter(map(len, coded), np.int64, len(coded))
        self.known.update(zip(new, range(len(self.starts) - 1, len(self.starts) - 1 + len(new))))
        self.starts = np.concatenate((self.starts, self.starts[-1] + np.cumsum(lengths)))
        self.ids = np.concatenate((self.ids, np.fromiter(chain.from_iterable(coded), np.uint32, lengths.sum())))
        return np.fromiter(map(self.known.__getitem__, words), np.int64, len(words))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """(offsets, ids) of the texts, each followed by the end token; a null text has that token only."""
        offsets, codes, vocabulary = coded_words(texts)
        # A capital I with a dot becomes a letter and a mark, at which the tokenizer splits; such words stay as they are.
        dotted = pc.match_substring(vocabulary, "\u0130")
        low = pc.if_else(dotted, vocabulary, pc.utf8_lower(vocabulary))
        marked = pc.and_not(pc.match_substring_regex(low, r"^\pL+[.,]$"), dotted)
        roots = pc.if_else(marked, pc.utf8_slice_codeunits(low, 0, -1), low).dictionary_encode()
        mark = pc.if_else(marked, pc.utf8_slice_codeunits(low, -1), "").dictionary_encode()
        found = self.entries([*mark.dictionary.to_pylist(), *roots.dictionary.to_pylist()])
        marks = found[np.asarray(mark.indices)]
        # The ids of the batch's distinct words in a row, with the end token as one more word.
        ids, starts = self._joined(np.append(np.column_stack((found[len(mark.dictionary):][np.asarray(roots.indices)], marks)), [[0, 1]], axis=0).ravel())
        starts = starts[::2].astype(np.int32)
        words, ends = np.full(len(codes) + len(texts), len(vocabulary), np.int32), offsets[1:] + np.arange(len(texts))
        inner = np.ones(len(words), bool)
        inner[ends] = False
        words[inner] = codes
        take, after = _spread(starts, words)
        return after[np.concatenate(([0], ends + 1))], ids[take]

    def _joined(self, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        take, after = _spread(self.starts, entries)
        return self.ids[take], after


def _spread(starts: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Indices of all that these entries hold, one entry after the other, and where each begins there."""
    lengths = np.diff(starts)[entries]
    after = np.zeros(len(entries) + 1, np.int64)
    np.cumsum(lengths, out=after[1:])
    shift = (starts[entries] - after[:-1]).astype(np.int64)
    return np.repeat(shift, lengths) + np.arange(after[-1]), after


_coders: dict[str, WordTokens] = {}


def token_pieces(docs: DataFrame, vocabulary: str, capacity: int = CAPACITY, text: str = "text",
                 keep_ids: bool = True) -> DataFrame:
    """One row per piece of a document: its other columns, piece, start, length, ids_crc32 and, if asked for, ids.

    Only documents of more than ``capacity`` tokens (with the end token) have
    several pieces.  ``vocabulary`` is the tokenizer file, readable on every node.
    """
    others = [c for c in docs.columns if c not in (text, "piece", "start", "length", "ids_crc32", "ids")]
    rows = docs.select(*others, text)
    fields = "piece int, start bigint, length bigint, ids_crc32 bigint" + ", ids array<int>" * keep_ids
    schema = with_fields(rows.drop(text).schema, fields)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = _coders.get(vocabulary) or _coders.setdefault(vocabulary, WordTokens(vocabulary))
        for batch in text_parts(batches, len(others)):
            offsets, ids = coder.encode(batch.column(batch.num_columns - 1))
            n = np.diff(offsets)
            pieces = -(-n // capacity)
            owner = np.repeat(np.arange(len(n)), pieces)
            piece = np.arange(len(owner)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
            start = piece * capacity
            length = np.minimum(capacity, n[owner] - start)
            at = offsets[owner] + start
            raw = memoryview(ids.astype("<u4")).cast("B")
            crc = [zlib.crc32(raw[4 * a:4 * b]) for a, b in zip(at.tolist(), (at + length).tolist())]
            columns = [batch.column(i).take(pa.array(owner)) for i in range(batch.num_columns - 1)]
            columns += [pa.array(piece, pa.int32()), pa.array(start), pa.array(length), pa.array(crc, pa.int64())]
            if keep_ids:
                columns.append(pa.ListArray.from_arrays(pa.array(np.append(at, len(ids)), pa.int32()), pa.array(ids.astype(np.int32))))
            yield pa.RecordBatch.from_arrays(columns, names=schema.names)

    return rows.mapInArrow(cut, schema)


class BestFit:
    """Open sequences in a bitset keyed by free space: bit f is set while one with f free places is open."""

    def __init__(self, capacity: int, open_sequences: int):
        self.capacity, self.limit = capacity, open_sequences
        self.bits, self.open, self.made = 0, 0, 0
        self.by_free: list[list[int]] = [[] for _ in range(capacity + 1)]

    def _take(self, free: int) -> int:
        found = self.by_free[free].pop()
        if not self.by_free[free]:
            self.bits ^= 1 << free
        self.open -= 1
        return found

    def place(self, length: int) -> tuple[int, int]:
        """(sequence, offset) of a piece of this length."""
        fitting = self.bits >> length
        if fitting:
            free = length + (fitting & -fitting).bit_length() - 1
            sequence = self._take(free)
        else:
            free, sequence = self.capacity, self.made
            self.made += 1
            if self.open == self.limit and length < free:
                self._take((self.bits & -self.bits).bit_length() - 1)  # the fullest closes
        left = free - length
        if left:
            self.by_free[left].append(sequence)
            self.bits |= 1 << left
            self.open += 1
        return sequence, self.capacity - free


def packed(pieces: DataFrame, capacity: int = CAPACITY, open_sequences: int = OPEN_SEQUENCES,
           length: str = "length") -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``, the piece's place in its sequence.

    Pieces are dealt evenly to tasks of about ``SEQUENCES_PER_TASK`` sequences
    each, so what the last open sequences leave empty stays a small share.
    ``pieces`` should be a stored table: its lengths are summed first.
    Lengths must lie between 1 and ``capacity``.
    """
    total = pieces.agg(F.sum(length)).first()[0] or 0
    tasks = -(-total // (capacity * SEQUENCES_PER_TASK)) or 1
    schema = with_fields(pieces.schema, "sequence_id bigint, offset bigint")
    at = pieces.columns.index(length)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bins, first = BestFit(capacity, open_sequences), TaskContext.get().partitionId() << 40
        for batch in batches:
            places = [bins.place(n) for n in batch.column(at).to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array([first + s for s, _ in places], pa.int64()), pa.array([o for _, o in places], pa.int64())],
                names=schema.names)

    return pieces.repartition(tasks).mapInArrow(place, schema)


def vocabulary_file(name: str = "word_bpe_49k.json") -> str:
    """The tokenizer file of this name in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def pack_documents(spark: SparkSession, data_dir: str, vocabulary: str | None = None) -> DataFrame:
    """Every document's pieces with their places in training sequences of 2048 tokens."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    pieces = stored(token_pieces(docs, vocabulary or vocabulary_file(), keep_ids=False))
    return packed(pieces).select("doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset")
