"""Removal of passages that already occur earlier in the corpus, word for word.

A window is 20 consecutive words. Windows are sharded by content: each belongs
to the anchor that is the smallest hash among its six-word runs, so equal
windows meet in one shard however far apart their documents are, and the work
grows with the corpus, not with documents times shards. Neighbouring windows
with one anchor form a passage. Passages equal as a whole are settled by their
hash; the others are searched in a compressed FM-index of their shard.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tagpulse.llm.common import stored
from tagpulse.llm.fm_index import FMIndex
from tagpulse.llm.wordhash import chunks, mixed, running_hash, windows, word_hashes

WINDOW = 20
ANCHOR = 6
SHARD_PASSAGES = 20_000
# An anchor with more different passages than this, such as a popular phrase,
# spreads over the shards window by window.
POPULAR = 1_000


def passages(words: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, ...]:
    """Text number, first word, number of windows, anchor and content hash of every passage."""
    empty = np.empty(0, np.int64)
    if len(words) < WINDOW:
        return empty, empty, empty, empty, empty
    owner = np.repeat(np.arange(len(first) - 1), np.diff(first))
    count = len(words) - WINDOW + 1
    hashes = windows(words, ANCHOR)
    best, at = hashes[:count].copy(), np.arange(count)
    for k in range(1, WINDOW - ANCHOR + 1):
        less = hashes[k : k + count] < best
        best[less] = hashes[k : k + count][less]
        at[less] = np.flatnonzero(less) + k
    valid = owner[:count] == owner[WINDOW - 1 :]
    new = valid.copy()
    new[1:] &= ~valid[:-1] | (at[1:] != at[:-1]) | (owner[1:count] != owner[: count - 1])
    starts = np.flatnonzero(new)
    if not len(starts):
        return empty, empty, empty, empty, empty
    sizes = np.add.reduceat(valid.astype(np.int64), starts)
    bodies = mixed(running_hash(words, starts, starts + sizes + WINDOW - 1) + sizes.astype(np.uint64))
    return owner[starts], starts - first[owner[starts]], sizes, best[starts].view(np.int64), bodies.view(np.int64)


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = batch.column("text").to_pylist()
        for start, end in chunks(texts):
            owner, at, sizes, anchors, bodies = passages(*word_hashes(texts[start:end]))
            again = np.ones(len(owner), bool)  # repeats within a document need no search
            again[np.unique(mixed(bodies.view(np.uint64)) + owner.astype(np.uint64), return_index=True)[1]] = False
            anchors[again] += np.arange(again.sum())  # and no common place to meet
            ids = batch.column("doc_id").slice(start, end - start).take(pa.array(owner))
            columns = [ids, pa.array(at, pa.int32()), pa.array(sizes, pa.int32()), pa.array(anchors), pa.array(bodies), pa.array(again)]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "at", "n", "anchor", "body", "again"])


def _search(table: pa.Table) -> pa.Table:
    """Windows of a shard's passages that occur earlier, as spans (doc_id, at, n = 1)."""
    table = table.sort_by([("doc_id", "ascending"), ("at", "ascending")])  # text order is corpus order
    words, first = word_hashes(table.column("words").to_pylist())
    known, symbols = np.unique(words, return_inverse=True)
    count = len(first) - 1
    starts = first[:-1] + np.arange(count)  # one separator after each passage
    ends = first[1:] + np.arange(count)
    text = np.zeros(len(words) + count, np.int64)
    text[np.arange(len(words)) + np.repeat(np.arange(count), np.diff(first))] = symbols + 1
    at, earliest = FMIndex(text, len(known) + 1, WINDOW).first_occurrences(text, starts, ends)
    at = at[earliest < at]
    passage = np.searchsorted(starts, at, side="right") - 1
    where = table.column("at").to_numpy()[passage] + at - starts[passage]
    ids = table.column("doc_id").combine_chunks().take(pa.array(passage))
    return pa.table({"doc_id": ids, "at": pa.array(where, pa.int32()), "n": pa.array(np.ones(len(at)), pa.int32())})


def repeated_spans(documents: DataFrame) -> DataFrame:
    """(doc_id, at, n): n windows from word ``at`` on whose words also start earlier.

    Earlier means in a document with a smaller doc_id, or before in the same one.
    """
    id_type = documents.schema["doc_id"].dataType.simpleString()
    texts = documents.select("doc_id", "text").where(F.col("text").isNotNull())
    found = texts.mapInArrow(_cut, f"doc_id {id_type}, at int, n int, anchor long, body long, again boolean")
    anchor = Window.partitionBy("anchor")
    judged = stored(
        found.withColumn("copy", F.col("again") | F.lag("body").over(anchor.orderBy("body", "doc_id", "at")).eqNullSafe(F.col("body")))
        .withColumn("differ", F.min("body").over(anchor) != F.max("body").over(anchor))
        .where(F.col("copy") | F.col("differ"))
        .withColumn("popular", F.count("*").over(anchor) > POPULAR)
        .select("doc_id", "at", "n", "anchor", "copy", "popular"),
        "passages",
    )
    open_ = judged.where(~F.col("copy"))
    shards = open_.count() // SHARD_PASSAGES + 1

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                words = batch.column("text")[i].as_py().encode("utf-8", "surrogatepass").split()
                rows = []
                for p in batch.column("open")[i].as_py():
                    if p["popular"]:
                        for at in range(p["at"], p["at"] + p["n"]):
                            text = b" ".join(words[at : at + WINDOW])
                            rows.append((int.from_bytes(hashlib.blake2b(text, digest_size=4).digest()) % shards, at, text))
                    else:
                        rows.append((p["anchor"] % shards, p["at"], b" ".join(words[p["at"] : p["at"] + p["n"] + WINDOW - 1])))
                shard, at, text = zip(*rows, strict=True)
                ids = batch.column("doc_id").take(pa.array([i] * len(rows)))
                columns = [ids, pa.array(shard, pa.int32()), pa.array(at, pa.int32()), pa.array(text, pa.binary()).cast(pa.string())]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "shard", "at", "words"])

    wanted = open_.groupBy("doc_id").agg(F.collect_list(F.struct("at", "n", "anchor", "popular")).alias("open"))
    searched = (
        texts.join(wanted, "doc_id")
        .mapInArrow(read, f"doc_id {id_type}, shard int, at int, words string")
        .groupBy("shard")
        .applyInArrow(_search, f"doc_id {id_type}, at int, n int")
    )
    return judged.where("copy").select("doc_id", "at", "n").unionByName(searched)


def without_repeats(documents: DataFrame) -> DataFrame:
    """doc_id, n_words, n_removed and ``kept`` (the kept words joined by one space) of every document.

    A word goes if a window that covers it also starts earlier in the corpus;
    all windows are judged on the full texts. Words are runs without ASCII
    white space, unchanged. A null text has none.
    """
    id_type = documents.schema["doc_id"].dataType.simpleString()
    spans = repeated_spans(documents).groupBy("doc_id").agg(F.collect_list(F.struct("at", "n")).alias("spans"))

    def drop(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            totals, removed, kept = [], [], []
            for text, found in zip(batch.column("text"), batch.column("spans"), strict=True):
                words = (text.as_py() or "").encode("utf-8", "surrogatepass").split()
                totals.append(len(words))
                if found.is_valid:
                    at, n = (found.values.field(name).to_numpy() for name in ("at", "n"))
                    change = np.bincount(at, minlength=len(words) + 1) - np.bincount(at + n + WINDOW - 1, minlength=len(words) + 1)
                    keep = np.cumsum(change)[:-1] == 0
                    words = [w for w, k in zip(words, keep.tolist(), strict=True) if k]
                removed.append(totals[-1] - len(words))
                kept.append(b" ".join(words))
            columns = [batch.column("doc_id"), pa.array(totals, pa.int64()), pa.array(removed, pa.int64()), pa.array(kept, pa.binary()).cast(pa.string())]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_words", "n_removed", "kept"])

    return documents.select("doc_id", "text").join(spans, "doc_id", "left").mapInArrow(
        drop, f"doc_id {id_type}, n_words long, n_removed long, kept string"
    )
