"""Fill-in-the-middle training texts from piece tables.

A text is never rewritten while it is worked on.  It stays in an immutable buffer,
next to a second buffer with the sentinels, and a document is a list of
descriptors: which buffer, from where to where.  Cutting splits the text's
descriptor in three, an arrangement puts them and the sentinels in order, and the
inverse arrangement restores the text.  Checksums read the descriptors one after
the other.  A text is cut between units: a unit is a word with the white space
before it, or the white space that ends the text.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pvlake.llm.storage import read_table, with_fields
from pvlake.llm.words import text_parts

SEED = 42
#: Percentage of documents that are rearranged, and of those that start with the suffix.
REARRANGED, SUFFIX_FIRST = 50, 80
SENTINELS = b"<P><S><M>"
PREFIX, SUFFIX, MIDDLE = (0, 3), (3, 6), (6, 9)
_SENTINEL = re.compile(rb"<[PSM]>")
#: Order of the parts (0 prefix, 1 middle, 2 suffix) and of the sentinels before them, by form.
ARRANGEMENTS = {"psm": ((0, 2, 1), (PREFIX, SUFFIX, MIDDLE)), "spm": ((2, 0, 1), (SUFFIX, PREFIX, MIDDLE))}
_WHITE = np.zeros(256, bool)
_WHITE[[0x20, *range(0x09, 0x0E)]] = True

Piece = tuple[memoryview, int, int]


def text_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """(offsets, bytes) of the texts in UTF-8; a null text is empty."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    whole = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return offsets - offsets[0], whole[offsets[0]:offsets[-1]]


def unit_ends(offsets: np.ndarray, data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(offsets, ends): where each unit of each text ends, as positions in ``data``."""
    white = _WHITE[data]
    last = np.zeros(len(data), bool)
    filled = offsets[1:][np.diff(offsets) > 0]
    last[filled - 1] = True  # a text's last byte ends a unit, whatever it is
    ending = last.copy()
    ending[:-1] |= ~white[:-1] & white[1:]
    ends = np.flatnonzero(ending) + 1
    return np.searchsorted(ends, offsets, side="right"), ends


def draws(key: object, seed: int = SEED) -> tuple[int, int, int, int]:
    """Four 32-bit numbers that depend on the seed and the document's key only."""
    digest = hashlib.sha256(f"{seed}:{key}".encode()).digest()
    return tuple(int.from_bytes(digest[i:i + 4], "big") for i in range(0, 16, 4))


def arranged(parts: list[Piece], form: str) -> list[Piece]:
    """The descriptors of a document's output from those of its prefix, middle and suffix."""
    order, sentinels = ARRANGEMENTS[form]
    return [piece for part, (a, b) in zip(order, sentinels) for piece in ((memoryview(SENTINELS), a, b), parts[part])]


def restored(output: memoryview, form: str) -> list[Piece]:
    """The descriptors of the text from an output alone: its sentinels show the cuts, the inverse order undoes the form."""
    if form == "plain":
        return [(output, 0, len(output))]
    marks = [m.span() for m in _SENTINEL.finditer(output)]
    parts = [(output, a, b) for (_, a), b in zip(marks, [*(m[0] for m in marks[1:]), len(output)])]
    return [parts[i] for i in np.argsort(ARRANGEMENTS[form][0])]


def sha256(pieces: list[Piece]) -> str:
    digest = hashlib.sha256()
    for buffer, a, b in pieces:
        digest.update(buffer[a:b])
    return digest.hexdigest()


def written(pieces: list[Piece]) -> bytes:
    return b"".join(buffer[a:b] for buffer, a, b in pieces)


def fill_in_middle(docs: DataFrame, key: str = "doc_id", text: str = "text", seed: int = SEED,
                   rearranged: int = REARRANGED, suffix_first: int = SUFFIX_FIRST) -> DataFrame:
    """One row per document: its key, units, form, prefix_chars, middle_chars, output and output_sha256.

    ``form`` is psm (prefix, suffix, middle), spm (suffix, prefix, middle) or plain.
    Plain documents keep their text: those without any, those that spell a
    sentinel, and those not drawn.  All draws depend on the key, so repeated rows
    give equal rows.  A null text counts as empty, a null key draws as ``None``.
    No other column is read, so their names do not matter.
    """
    def rearrange(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_parts(batches, 1):
            offsets, data = text_buffer(batch.column(1))
            firsts, ends = unit_ends(offsets, data)
            view = memoryview(data)
            chars = np.concatenate(([0], np.cumsum((data & 0xC0) != 0x80)))
            forms, prefix, middle, outputs, sums = [], [], [], [], []
            for i, name in enumerate(batch.column(0).to_pylist()):
                start, end, n = int(offsets[i]), int(offsets[i + 1]), int(firsts[i + 1] - firsts[i])
                one, two, three, four = draws(name, seed)
                if not n or three % 100 >= rearranged or _SENTINEL.search(view[start:end]):
                    forms.append("plain")
                    prefix.append(None)
                    middle.append(None)
                    pieces = [(view, start, end)]
                else:
                    forms.append("spm" if four % 100 < suffix_first else "psm")
                    cuts = sorted((one % (n + 1), two % (n + 1)))
                    a, b = (int(ends[firsts[i] + c - 1]) if c else start for c in cuts)
                    prefix.append(int(chars[a] - chars[start]))
                    middle.append(int(chars[b] - chars[a]))
                    pieces = arranged([(view, start, a), (view, a, b), (view, b, end)], forms[-1])
                outputs.append(written(pieces))
                sums.append(sha256(pieces))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(np.diff(firsts)), pa.array(forms), pa.array(prefix, pa.int64()), pa.array(middle, pa.int64()),
                 pa.array(outputs, pa.binary()).cast(pa.string()), pa.array(sums)],
                names=[batch.schema.names[0], "units", "form", "prefix_chars", "middle_chars", "output", "output_sha256"])

    rows = docs.select(key, F.col(text).cast("string"))
    return rows.mapInArrow(rearrange, with_fields(
        rows.select(key).schema, "units bigint, form string, prefix_chars bigint, middle_chars bigint, output string, output_sha256 string"))


def restore_texts(arranged_rows: DataFrame, output: str = "output", form: str = "form", keep: tuple[str, ...] = ()) -> DataFrame:
    """The columns in ``keep``, then text and text_sha256: the original texts, rebuilt from output and form alone."""
    def restore(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_parts(batches, 1):
            offsets, data = text_buffer(batch.column(1))
            view = memoryview(data)
            pieces = [restored(view[a:b], f) for f, a, b in zip(batch.column(0).to_pylist(), offsets.tolist(), offsets[1:].tolist())]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[2:], pa.array(map(written, pieces), pa.binary()).cast(pa.string()), pa.array(map(sha256, pieces), pa.string())],
                names=[*batch.schema.names[2:], "text", "text_sha256"])

    rows = arranged_rows.select(F.col(form).alias("_form"), F.col(output).alias("_output"), *keep)
    return rows.mapInArrow(restore, with_fields(rows.select(*keep).schema, "text string, text_sha256 string"))


def rearranged_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's cut and form, with checksums of its output and of the text restored from it."""
    found = fill_in_middle(read_table(spark, data_dir, "documents"))
    kept = ("doc_id", "units", "form", "prefix_chars", "middle_chars", "output_sha256")
    return restore_texts(found, keep=kept).select(
        "doc_id", F.col("units").alias("n"), *kept[2:], F.col("text_sha256").alias("restored_sha256"))
