"""Line deduplication by pairwise alignment of overlapping documents.

Documents overlap where they share lines or pairs of neighbouring lines. A
later document is aligned by patience diff with every earlier one that was the
first to hold such a line or pair, and the common blocks are deleted from it.
"""

from __future__ import annotations

from bisect import bisect_left
from collections import Counter, defaultdict
from collections.abc import Iterator
from itertools import pairwise

import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagpulse.llm.common import WORD_SPACE, stored

LEAST_WORDS = 5  # shorter common blocks stay: "Yes." is no copy
SALTS = 32  # a line found in many documents is looked up in so many parts


def numbered_lines(text: str) -> Iterator[tuple[int, int, int]]:
    """(position, hash, words) of each line with a word, white space around it ignored.

    The hash covers how many equal lines came before, so every line is unique
    in its document, as patience diff needs.
    """
    seen: Counter[str] = Counter()
    for at, line in enumerate(text.split("\n")):
        line = line.strip(WORD_SPACE)
        if line:
            seen[line] += 1
            digest = xxhash.xxh64_intdigest(line.encode("utf-8", "surrogatepass"), seen[line])
            yield at, digest - (1 << 63), len(line.split())


def _pair(a: int, b: int) -> int:
    """Hash of two neighbouring lines from their own."""
    return xxhash.xxh64_intdigest(a.to_bytes(8, "little", signed=True) + b.to_bytes(8, "little", signed=True)) - (1 << 63)


def aligned(pairs: list[tuple[int, int]]) -> list[int]:
    """Indexes of a longest run of pairs that rise in both members, by patience sorting.

    ``pairs`` (place here, place there) are sorted by their first member.
    """
    tops: list[int] = []
    top_at: list[int] = []
    below = [-1] * len(pairs)
    for i, (_, there) in enumerate(pairs):
        pile = bisect_left(tops, there)
        below[i] = top_at[pile - 1] if pile else -1
        tops[pile : pile + 1] = [there]
        top_at[pile : pile + 1] = [i]
    chain, i = [], top_at[-1] if top_at else -1
    while i >= 0:
        chain.append(i)
        i = below[i]
    return chain[::-1]


def copied_lines(shared: list[tuple[int, int, int, int, int, int]], least_words: int = LEAST_WORDS) -> list[int]:
    """Places in the text of the lines to delete, from (other document, line here, line there, lines,
    words and place of the first), lines counted without blank ones.

    A block are aligned lines that follow each other in both documents.
    """
    words, places, by_document = {}, {}, defaultdict(set)
    for other, here, there, lines, n, place in shared:
        words[here], places[here] = n, place
        by_document[other].update((here + i, there + i) for i in range(lines))
    copied = set()
    for pairs in by_document.values():
        ordered = sorted(pairs)
        block: list[tuple[int, int]] = []
        for here, there in [*[ordered[i] for i in aligned(ordered)], (-1, -1)]:
            if block and (here, there) != (block[-1][0] + 1, block[-1][1] + 1):
                if sum(words[i] for i, _ in block) >= least_words:
                    copied.update(places[i] for i, _ in block)
                block = []
            block.append((here, there))
    return sorted(copied)


def without_copied_lines(documents: DataFrame) -> DataFrame:
    """The documents without the lines that they share with earlier ones.

    Each line, and each pair of neighbouring lines, is looked up at the first
    document (smallest doc_id) that holds it, however many others do, so the
    work follows the number of lines. Per pair of documents the longest common
    order of lines is kept as aligned; moved lines stay. Aligned lines that
    follow each other in both documents, blank lines aside, form a block,
    deleted if it has at least five words. Adds ``n_lines`` and ``n_removed``;
    all other columns stay, ``text`` is the shortened text. A null text stays
    null, repeated lines inside one document stay unless an earlier document
    repeats them too. ``doc_id`` must be unique: rows that share one are taken
    for one document.
    """
    id_type = documents.schema["doc_id"].dataType.simpleString()

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for i, text in zip(batch["doc_id"], batch["text"], strict=True):
                lines = list(numbered_lines(text))
                rows += [(i, at, line, 1, words, place) for at, (place, line, words) in enumerate(lines)]
                rows += [(i, at, _pair(a, b), 2, words, place) for at, ((place, a, words), (_, b, _)) in enumerate(pairwise(lines))]
            yield pd.DataFrame(rows, columns=["doc_id", "at", "line", "lines", "words", "place"])

    texts = documents.select("doc_id", "text").where(F.col("text").isNotNull())
    lines = stored(texts.mapInPandas(cut, f"doc_id {id_type}, at int, line long, lines int, words int, place int"), "lines")
    first = (
        lines.groupBy("line")
        .agg(F.count("*").alias("n"), F.min(F.struct("doc_id", "at")).alias("first"))
        .where("n > 1")
        .select("line", F.col("first.doc_id").alias("other"), F.col("first.at").alias("there"))
        .withColumn("salt", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))))
    )
    shared = (
        lines.withColumn("salt", F.pmod(F.xxhash64("doc_id"), F.lit(SALTS)).cast("int"))
        .join(first, ["line", "salt"])
        .where(F.col("doc_id") != F.col("other"))
        .groupBy("doc_id")  # a document's own lines: no more than its text
        .agg(F.collect_list(F.struct("other", "at", "there", "lines", "words", "place")).alias("shared"))
    )

    def find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            marks = []
            for rows in batch["shared"]:
                copied = set(copied_lines([(r["other"], r["at"], r["there"], r["lines"], r["words"], r["place"]) for r in rows]))
                marks.append([i in copied for i in range(max(copied, default=-1) + 1)])
            yield pd.DataFrame({"doc_id": batch["doc_id"], "_copied": marks})

    marked = shared.mapInPandas(find, f"doc_id {id_type}, _copied array<boolean>").where(F.size("_copied") > 0)
    kept = F.filter(F.split("text", "\n"), lambda line, i: ~F.coalesce(F.get("_copied", i), F.lit(False)))
    out = [F.col(f"`{c}`") if c != "text" else F.when(F.col("_copied").isNull(), F.col("text")).otherwise(F.array_join(kept, "\n")).alias("text") for c in documents.columns]
    return documents.drop("n_lines", "n_removed").join(marked, "doc_id", "left").select(
        *[c for c, name in zip(out, documents.columns, strict=True) if name not in ("n_lines", "n_removed")],
        F.when(F.col("text").isNull(), 0).otherwise(F.size(F.split("text", "\n"))).cast("long").alias("n_lines"),
        F.coalesce(F.size(F.filter("_copied", lambda x: x)), F.lit(0)).cast("long").alias("n_removed"),
    )
