"""Packing of tokenised documents into training sequences of fixed length.

A document is cut into full sequences, then a piece whose length is a multiple
of an eighth of a sequence, then a short rest. So pieces can fill sequences
even if all documents are equally long. They are combined by cutting stock (see
``cutting_stock``): the histogram of their lengths gives patterns, and the
pieces of each length, numbered, fill the patterns' places. Each pattern's
copies are spread evenly over the sequences, so pieces numbered in the order of
a mix give sequences that follow it.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
import tiktoken
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tagpulse.llm.common import running_total, slices_for
from tagpulse.llm.cutting_stock import whole_patterns, width_classes

CAPACITY = 2048
END_OF_DOCUMENT = 1
# How byte-level BPE vocabularies of this kind cut a text before merging bytes;
# possessive repeats (++) spare the matcher from stepping back.
_WORDS = r"""'(?:[sdmt]|ll|ve|re)| ?\p{L}++| ?\p{N}++| ?[^\s\p{L}\p{N}]++|\s++$|\s+(?!\S)|\s"""
_SLICE_ROWS = 4_096  # stored rows whose pieces of one length are numbered together


def byte_ranks(content: dict) -> tuple[dict[bytes, int], dict[str, int]]:
    """Byte strings with their ids, and special tokens with theirs, of a byte-level BPE tokenizer file.

    Such files write each byte as one printable character: itself if it is
    visible in Latin-1, else the next free one from U+0100.
    """
    visible = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in visible]
    byte = {chr(b): b for b in visible} | {chr(256 + i): b for i, b in enumerate(hidden)}
    special = {token["content"]: token["id"] for token in content["added_tokens"]}
    return {bytes(byte[c] for c in token): i for token, i in content["model"]["vocab"].items() if token not in special}, special


class TextTokenizer:
    """Token ids of texts, as little-endian 32-bit bytes.

    ``path`` is a byte-level BPE tokenizer file. A special token written in a
    text gets its own id, as the file defines it.
    """

    def __init__(self, path: str) -> None:
        with open(path, encoding="utf-8") as file:
            ranks, special = byte_ranks(json.load(file))
        self.encoding = tiktoken.Encoding("corpus", pat_str=_WORDS, mergeable_ranks=ranks, special_tokens=special)

    def encode(self, text: str) -> bytes:
        return self.encoding.encode_to_numpy(text, allowed_special="all").astype("<u4").tobytes()


@lru_cache(2)
def _tokenizer(path: str) -> TextTokenizer:
    return TextTokenizer(path)


def stored_place() -> Column:
    """Where a row of a stored table stands: its file, then its row there."""
    return F.struct(F.col("_metadata.file_name").alias("file"), F.col("_metadata.row_index").alias("row"))


def token_pieces(documents: DataFrame, tokenizer: str, capacity: int = CAPACITY, end: int = END_OF_DOCUMENT, carried: tuple[str, ...] = ()) -> DataFrame:
    """Each document's token ids in pieces of at most ``capacity``.

    Returns doc_id, ``start`` (ids before the piece), ``length``, ``doc_tokens``
    and ``ids`(little-endian unsigned 32-bit), then the document's ``carried``
    columns. Every document ends with the id ``end``, so a null or empty text
    still gives one piece. ``tokenizer`` is the path of a tokenizer file that
    the executors can read.
    """
    closing = np.array([end], "<u4").tobytes()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                part = batch.slice(at, 256)
                owner, start, pieces, totals = [], [], [], []
                for i, text in enumerate(part.column("text")):
                    coded = _tokenizer(tokenizer).encode(text.as_py() or "") + closing
                    total = len(coded) // 4
                    full = total - total % capacity
                    cuts = sorted({*range(0, full + 1, capacity), total - (total - full) % max(1, capacity // 8), total})
                    for first, last in zip(cuts, cuts[1:], strict=False):
                        owner.append(i)
                        start.append(first)
                        pieces.append(coded[4 * first : 4 * last])
                        totals.append(total)
                owners = pa.array(owner, pa.int64())
                yield pa.RecordBatch.from_arrays(
                    [
                        part.column("doc_id").take(owners),
                        pa.array(start, pa.int64()),
                        pa.array([len(p) // 4 for p in pieces], pa.int64()),
                        pa.array(totals, pa.int64()),
                        pa.array(pieces, pa.binary()),
                        *[part.column(c).take(owners) for c in carried],
                    ],
                    ["doc_id", "start", "length", "doc_tokens", "ids", *carried],
                )

    types = {c: documents.schema[c].dataType.simpleString() for c in ("doc_id", *carried)}
    schema = [f"doc_id {types['doc_id']}, start long, length long, doc_tokens long, ids binary", *[f"{c} {types[c]}" for c in carried]]
    return documents.select("doc_id", "text", *carried).mapInArrow(cut, ", ".join(schema))


class SpreadPatterns:
    """Places for the pieces of each width, every pattern's copies spread evenly.

    ``plan`` holds (pattern, copies) pairs. Of all n sequences, numbered in
    steps, a pattern with c copies has had round(s c / n) when step s begins,
    so nothing needs to be listed: a piece's rank within its width gives its step.
    """

    def __init__(self, plan: list[tuple[np.ndarray, int]]) -> None:
        self.patterns = np.atleast_2d(np.array([pattern for pattern, _ in plan], np.int64))
        self.copies = np.array([n for _, n in plan], np.int64)
        self.steps = int(self.copies.sum())
        self.slots = np.cumsum(self.patterns, 1) - self.patterns

    def _had(self, step: np.ndarray, held: np.ndarray | slice = slice(None)) -> np.ndarray:
        return (step[:, None] * self.copies[held] + self.steps // 2) // self.steps

    def locate(self, width: int, rank: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Sequence and slot of the pieces with these ranks (from 0) among those of a width."""
        held = np.flatnonzero(self.patterns[:, width])
        each = self.patterns[held, width]
        step, after = np.zeros(len(rank), np.int64), np.full(len(rank), self.steps)
        while (after - step > 1).any():  # the last step that begins with no more than ``rank`` pieces placed
            middle = (step + after) // 2
            reached = self._had(middle, held) @ each <= rank
            step, after = np.where(reached, middle, step), np.where(reached, after, middle)
        had, have = self._had(step), self._had(step + 1)
        ends = np.cumsum((have - had)[:, held] * each, 1)
        nth = rank - had[:, held] @ each
        at = (ends <= nth[:, None]).sum(1)  # of the step's patterns with this width
        row = np.arange(len(rank))
        nth -= np.where(at > 0, ends[row, at - 1], 0)
        earlier = np.cumsum(have - had, 1) - (have - had)
        return had.sum(1) + earlier[row, held[at]] + nth // each[at], self.slots[held[at], width] + nth % each[at]


def assign_sequences(pieces: DataFrame, capacity: int = CAPACITY, place: str | None = None) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` (from 0, without gaps) to stored pieces.

    ``pieces`` holds doc_id, start and length (1 to ``capacity``), and is read
    several times, so it should be a stored table. Only the histogram of
    lengths, at most ``capacity`` rows, reaches the driver. ``place`` names a
    column made by ``stored_place``: the sequences then follow that order of
    the documents, else a pseudo-random one.
    """
    ends = width_classes(capacity)
    demand = np.zeros(len(ends), np.int64)
    for row in pieces.groupBy("length").count().collect():
        demand[np.searchsorted(ends, row["length"])] += row["count"]
    total = int(demand.sum())
    present = np.flatnonzero(demand)
    spread = SpreadPatterns(whole_patterns(ends[present], demand[present], capacity))

    @F.pandas_udf("sequence_id long, slot long")
    def locate(width: pd.Series, rank: pd.Series) -> pd.DataFrame:
        found = np.zeros((2, len(width)), np.int64)
        for w in width.unique():
            at = np.flatnonzero(width == w)
            found[:, at] = spread.locate(int(np.searchsorted(present, w)), rank.to_numpy(np.int64)[at])
        return pd.DataFrame({"sequence_id": found[0], "slot": found[1]})

    classes = ",".join(map(str, np.searchsorted(ends, np.arange(capacity + 1))))  # of every length, from 0
    width = F.get(F.split(F.lit(classes), ",").cast("array<int>"), F.col("length").cast("int"))

    if place:
        order, slices = [place, "start"], F.struct(F.col(place)["file"], F.floor(F.col(place)["row"] / _SLICE_ROWS))
    else:
        order, slices = ["doc_id", "start"], slices_for(total)
    ranked = running_total(pieces.withColumn("_width", width), ["_width"], order, slices, name="_rank")
    placed = ranked.withColumn("_at", locate("_width", "_rank")).select(*pieces.columns, "_at.sequence_id", F.col("_at.slot").alias("_slot"))
    before = Window.partitionBy("sequence_id").orderBy("_slot").rowsBetween(Window.unboundedPreceding, -1)
    return placed.withColumn("offset", F.coalesce(F.sum("length").over(before), F.lit(0))).drop("_slot")
