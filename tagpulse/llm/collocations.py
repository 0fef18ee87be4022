"""Collocations: phrases whose words occur together more often than apart.

Phrases of one to three words are counted exactly, and the counts that can
matter are kept as sorted streams: in prefix order a phrase lies beside the
words it starts with, in suffix order beside those it ends with. Merge joins
that walk two such streams in step give every phrase the counts of its left and
right parts and of the longer phrases around it.

Most phrases in a corpus are rare. So that they need not be written out, earlier
passes count checksums of pairs and then of triples, and leave bitmaps of those
that can be frequent; these save work and never decide a result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tagpulse.llm.common import stored
from tagpulse.llm.wordhash import byte_codes, chunks, mixed, running_hash, windows

LEAST = 10  # occurrences from which a phrase is a candidate
TOP = 2_000  # phrases reported per language
COVERED = 50  # per cent of a phrase's occurrences that lie in one longer phrase, from which it is dropped
_WORDS = ("w1", "w2", "w3")
_MARKS = np.isin(np.arange(256), list(b".,;:!?\n\x0b\x0c\r"))  # between words that are no phrase
_GAPS = _MARKS | np.isin(np.arange(256), list(b" \t"))
_LOWER = np.frombuffer(bytes(range(256)).lower(), np.uint8)
_MOST_BITS = 30  # size of the bitmap: 128 MB, whatever the corpus


class Sieve:
    """Bitmap, by their leading bits, of the checksums of phrases that can be frequent."""

    def __init__(self, bitmap: np.ndarray, bits: int) -> None:
        self.bitmap, self.bits = bitmap, bits

    def holds(self, checksums: np.ndarray) -> np.ndarray:
        place = checksums >> np.uint64(64 - self.bits)
        return (self.bitmap[place >> np.uint64(3)] >> (place & np.uint64(7)).astype(np.uint8) & 1).astype(bool)


class PhraseText:
    """The words of several texts: A-Z in lower case, cut at blanks, tabs and marks."""

    def __init__(self, texts: list[str | None], languages: list[str]) -> None:
        parts = [(t or "").encode("utf-8", "surrogatepass") for t in texts]
        self.data = _LOWER[np.frombuffer(b"\n".join(parts) + b"\n", np.uint8)]
        inside = np.concatenate([[False], ~_GAPS[self.data]])
        self.edges = np.flatnonzero(inside[1:] != inside[:-1])
        starts, ends = self.edges[::2], self.edges[1::2]
        self.owner = np.searchsorted(np.cumsum([len(p) + 1 for p in parts]), starts, side="right")
        piece = np.cumsum(_MARKS[self.data])[starts]
        self.joined = piece[1:] == piece[:-1]  # whether a word and the next are in one piece
        names, which = np.unique(np.array(languages, object), return_inverse=True)
        seeds = np.array([xxhash.xxh64_intdigest(n.encode("utf-8", "surrogatepass")) for n in names], np.uint64)
        self.hashes = mixed(running_hash(byte_codes(self.data), starts, ends) + seeds[which][self.owner])

    def phrases(self, size: int, sieves: list[Sieve]) -> tuple[np.ndarray, np.ndarray]:
        """Places where phrases of so many words start, and their checksums, without those that
        the bitmaps of pairs and longer phrases rule out."""
        checksums = windows(self.hashes, size)
        if size == 1:
            return np.arange(len(checksums)), checksums
        possible = self.joined.copy()
        for length in range(2, size + 1):
            if length > 2:
                possible = possible[1:] & possible[:-1]
            if length - 2 < len(sieves):
                at = np.flatnonzero(possible)
                possible[at] = sieves[length - 2].holds(windows(self.hashes, length)[at])
        at = np.flatnonzero(possible)
        return at, checksums[at]

    def written(self, at: np.ndarray, size: int) -> pa.Array:
        """The phrases of so many words that start at these places, with one blank between words."""
        offsets = pa.py_buffer(self.edges.astype(np.int32))  # words and the gaps between them take turns
        every = pa.Array.from_buffers(pa.string(), len(self.edges) - 1, [None, offsets, pa.py_buffer(self.data)])
        return pc.binary_join_element_wise(*[every.take(pa.array(2 * (at + i))) for i in range(size)], " ")


def _split(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[PhraseText, list[str]]]:
    for batch in batches:
        texts, languages = batch.column("text").to_pylist(), batch.column("lang").to_pylist()
        for start, end in chunks(texts):
            yield PhraseText(texts[start:end], languages[start:end]), languages[start:end]


def _sieve(texts: DataFrame, size: int, sieves: list[Sieve], least: int) -> Sieve:
    """The bitmap of phrases of ``size`` words that occur ``least`` times; ``sieves`` are those of shorter ones."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for text, _ in _split(batches):
            yield pa.RecordBatch.from_arrays([pa.array(text.phrases(size, sieves)[1].view(np.int64))], ["phrase"])

    counts = texts.mapInArrow(cut, "phrase long").groupBy("phrase").agg(F.count("*").alias("n"))
    frequent = stored(counts.where(F.col("n") >= least).select("phrase"), "frequent_phrases")
    bits = min(_MOST_BITS, max(18, (16 * frequent.count()).bit_length()))
    place = F.shiftrightunsigned("phrase", 64 - bits)
    blocks = frequent.groupBy(F.shiftright(place, 15).alias("block")).agg(F.bitmap_construct_agg(place.bitwiseAND(F.lit((1 << 15) - 1))).alias("bitmap"))
    bitmap = np.zeros((1 << bits - 15, 1 << 12), np.uint8)
    for row in blocks.toLocalIterator():
        bitmap[row["block"]] = np.frombuffer(row["bitmap"], np.uint8)
    return Sieve(bitmap.reshape(-1), bits)


def phrase_counts(documents: DataFrame, least: int = LEAST) -> DataFrame:
    """lang, w1, w2, w3 and ``n``: how often the words follow each other.

    All single words (``w2`` and ``w3`` null), and pairs (``w3`` null) and
    triples that occur ``least`` times or more. A-Z count as a-z; all other
    characters are kept as they are. Phrases do not cross the marks
    ``. , ; : ! ?`` or line ends.
    """
    texts = documents.select(F.coalesce("lang", F.lit("und")).alias("lang"), "text").where(F.col("text").isNotNull())
    sieves: list[Sieve] = []
    for size in (2, 3):
        sieves.append(_sieve(texts, size, sieves.copy(), least))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for text, languages in _split(batches):
            for size in (1, 2, 3):
                places, checksums = text.phrases(size, sieves)
                _, first, n = np.unique(checksums, return_index=True, return_counts=True)
                at = places[first]
                language = pa.array(languages, pa.string()).take(pa.array(text.owner[at]))
                yield pa.RecordBatch.from_arrays([language, text.written(at, size), pa.array(n, pa.int64())], ["lang", "phrase", "n"])

    # Phrases are counted as one text, which makes smaller rows than a column per word.
    counts = texts.mapInArrow(count, "lang string, phrase string, n long").groupBy("lang", "phrase").agg(F.sum("n").alias("n"))
    kept = counts.where(~F.contains("phrase", F.lit(" ")) | (F.col("n") >= least))
    return kept.select("lang", *[F.get(F.split("phrase", " "), i).alias(word) for i, word in enumerate(_WORDS)], "n")


def _merged(stream: DataFrame, other: DataFrame, on: dict[str, str], how: str = "inner", **values: str) -> DataFrame:
    """Add ``values`` (new name: column of ``other``) where the words ``on`` (here: there) are equal."""
    renamed = other.select("lang", *[F.col(there).alias(here) for here, there in on.items()], *[F.col(c).alias(name) for name, c in values.items()])
    return stream.join(renamed.hint("merge"), ["lang", *on], how)


def _cut(left: str, right: str, after: int) -> Column:
    """The score, up to 1,000,000, of a phrase cut after so many words; exact beyond 64 bits."""
    whole, l, r = (F.col(c).cast("decimal(19,0)") for c in ("n", left, right))
    score = F.call_function("div", whole * whole * F.lit(1_000_000).cast("decimal(7,0)"), l * r)
    return F.struct(score.cast("long").alias("score"), F.lit(after).alias("after"), F.col(left).alias("l"), F.col(right).alias("r"))


def collocations(documents: DataFrame, least: int = LEAST, top: int = TOP, covered: int = COVERED) -> DataFrame:
    """The ``top`` phrases of two or three words of every language.

    A phrase that occurs ``a`` times, its parts ``l`` and ``r`` times, scores
    a * a / (l * r) in millionths at its weakest cut (the first of equal ones).
    A phrase goes if one longer phrase holds ``covered`` per cent of its
    occurrences. Returns lang, rank (from 1), phrase, a, l, r, ``n`` (all words
    of the language) and score; ties in score go to the more frequent phrase,
    then to the first in byte order. Documents without a language share the
    language ``und``; a null text has no words; repeated rows count each time.

    Every part of a candidate is at least as frequent as the candidate, so the
    joins only need phrases that reach ``least`` themselves.
    """
    counts = stored(phrase_counts(documents, least), "phrases")
    words = counts.where(F.col("w2").isNull())
    sizes = words.groupBy("lang").agg(F.sum("n").alias("words"))
    frequent = words.where(F.col("n") >= least)
    pairs = _merged(counts.where(F.col("w2").isNotNull() & F.col("w3").isNull()).drop("w3"), frequent, {"w1": "w1"}, first="n")
    pairs = stored(_merged(pairs, frequent, {"w2": "w1"}, second="n"), "pairs")
    triples = _merged(counts.where(F.col("w3").isNotNull()), pairs, {"w1": "w1", "w2": "w2"}, first="first", start="n")
    triples = stored(_merged(triples, pairs, {"w2": "w1", "w3": "w2"}, last="second", end="n"), "triples")

    after = triples.groupBy("lang", "w1", "w2").agg(F.max("n").alias("n"))
    before = triples.groupBy("lang", "w2", "w3").agg(F.max("n").alias("n"))
    around = _merged(_merged(pairs, after, {"w1": "w1", "w2": "w2"}, "left", starting="n"), before, {"w1": "w2", "w2": "w3"}, "left", ending="n")
    longest = F.coalesce(F.greatest("starting", "ending"), F.lit(0))
    free = around.where(longest * 100 < F.col("n") * covered)
    candidates = free.select("lang", F.concat_ws(" ", "w1", "w2").alias("phrase"), "n", _cut("first", "second", 1).alias("cut")).unionByName(
        triples.select("lang", F.concat_ws(" ", *_WORDS).alias("phrase"), "n", F.least(_cut("first", "end", 1), _cut("start", "last", 2)).alias("cut"))
    )
    order = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("n"), "phrase")
    best = candidates.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    return best.join(sizes, "lang").select(
        "lang", F.col("rank").cast("long").alias("rank"), "phrase", F.col("n").alias("a"), "cut.l", "cut.r", F.col("words").alias("n"), "cut.score"
    )
