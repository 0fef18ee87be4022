"""Near-duplicate documents by ProbMinHash signatures, banding and verification.

A document is its set of five-word shingles, weighted by how often they occur.
Every shingle sends arrivals of a Poisson process, its rate the weight, to
random registers of the signature; a register keeps the earliest arrival. Two
signatures agree in a register with the probability Jaccard similarity of the
weighted sets. Copies are defined on plain sets, so a text with repeated
shingles gets a second signature in which every shingle weighs the same.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tagpulse.llm.common import stored
from tagpulse.llm.wordhash import chunks, mixed, windows, word_hashes
from tagpulse.operators.graph import connected_components

SHINGLE = 5
SIMILAR = 0.8
BANDS, ROWS = 20, 4  # a pair at similarity 0.8 shares a band with probability 0.99997
SMALL_BUCKET = 8  # up to this size all pairs of a bucket are verified
_ID_BITS = 48
_SLOTS = 1 << 23  # what is broadcast to find the texts of some documents never has more rows


def weighted_shingles(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct shingles of each text: text number, 48-bit hash and count, sorted.

    A text of one to four words is one shingle; one without words has none.
    """
    words, first = word_hashes(texts)
    counts = np.diff(first)
    owner = np.repeat(np.arange(len(texts)), counts)
    hashes = windows(words, SHINGLE)
    inside = owner[: len(hashes)] == owner[SHINGLE - 1 :] if len(hashes) else np.empty(0, bool)
    short = np.flatnonzero((counts > 0) & (counts < SHINGLE))
    whole = [mixed(windows(words[first[i] : first[i + 1]], int(counts[i]))) for i in short]
    owner = np.concatenate([owner[: len(hashes)][inside], short])
    hashes = np.concatenate([hashes[inside], *whole])
    keys = owner.astype(np.uint64) << np.uint64(_ID_BITS) | hashes >> np.uint64(64 - _ID_BITS)
    keys, counts = np.unique(keys, return_counts=True)
    return (keys >> np.uint64(_ID_BITS)).astype(np.int64), keys & np.uint64((1 << _ID_BITS) - 1), counts


def signatures(owner: np.ndarray, shingles: np.ndarray, weights: np.ndarray, texts: int, registers: int) -> np.ndarray:
    """ProbMinHash signature of each text (one row per text; 0 where a text has no shingle).

    All shingles send their first arrivals, then their second, and so on. A
    shingle stops once its next arrival is later than all registers of its
    text, since it can then change nothing.
    """
    earliest = np.full(texts * registers, np.inf)
    signature = np.zeros(texts * registers, np.uint64)
    time = np.zeros(len(shingles))
    state = mixed(shingles + np.uint64(1))
    while len(shingles):
        state = mixed(state + np.uint64(0x9E3779B97F4A7C15))
        time = time - np.log(((state >> np.uint64(11)).astype(np.float64) + 0.5) / 2.0**53) / weights
        at = owner * registers + (mixed(state) % np.uint64(registers)).astype(np.int64)
        np.minimum.at(earliest, at, time)
        won = earliest[at] == time
        signature[at[won]] = shingles[won]
        latest = earliest.reshape(texts, registers).max(1)
        going = time < latest[owner]
        owner, shingles, weights, time, state = owner[going], shingles[going], weights[going], time[going], state[going]
    return signature.reshape(texts, registers)


def _banded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = batch.column("text").to_pylist()
        for start, end in chunks(texts):
            owner, shingles, weights = weighted_shingles(texts[start:end])
            used = np.unique(owner)
            keys = _band_keys(signatures(owner, shingles, weights.astype(np.float64), end - start, BANDS * ROWS)[used])
            repeats = np.isin(owner, owner[weights > 1])
            plain = signatures(owner[repeats], shingles[repeats], np.ones(repeats.sum()), end - start, BANDS * ROWS)[used]
            both = np.concatenate([keys, _band_keys(plain)], 1)
            new = np.isin(used, owner[repeats])[:, None] & (both[:, BANDS:] != keys)  # a band that both signatures share counts once
            wanted = np.concatenate([np.ones_like(new), new], 1)
            ids = batch.column("doc_id").slice(start, end - start).take(pa.array(used))
            yield pa.RecordBatch.from_arrays([ids, _lists(both[wanted].view(np.int64), wanted.sum(1))], ["doc_id", "keys"])


def _band_keys(signature: np.ndarray) -> np.ndarray:
    keys = np.stack([windows(signature.reshape(-1), ROWS, seed=1)[b * ROWS :: BANDS * ROWS] for b in range(BANDS)], 1)
    return mixed(keys + np.arange(BANDS, dtype=np.uint64))


def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = batch.column("text").to_pylist()
        for start, end in chunks(texts):
            owner, shingles, _ = weighted_shingles(texts[start:end])
            lists = _lists(shingles.view(np.int64), np.bincount(owner, minlength=end - start))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id").slice(start, end - start), lists], ["doc_id", "shingles"])


def _lists(values: np.ndarray, sizes: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(sizes)]), pa.int32()), pa.array(values))


def _jaccard(a: Column, b: Column) -> Column:
    common = F.size(F.array_intersect(a, b))
    return common / (F.size(a) + F.size(b) - common)


def _similar(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs (a, b) whose sets of shingles are similar enough."""
    compared = pairs.join(sets.select(F.col("doc_id").alias("b"), F.col("shingles").alias("_b")), "b").join(
        sets.select(F.col("doc_id").alias("a"), F.col("shingles").alias("_a")), "a"
    )
    return stored(compared.where(_jaccard(F.col("_a"), F.col("_b")) >= SIMILAR).select("a", "b"), "near_links")


def _links(buckets: DataFrame, sets: DataFrame) -> DataFrame:
    """Verified links within buckets (``key``, ``doc_id``, ``weight``): between all members
    of small ones, and between each member of a larger one and the bucket's centre.

    The centre is the member whose other buckets are fullest: an original
    shares more bands with its altered copies than they do with each other.
    """
    best = F.min(F.struct((-F.col("weight")).alias("weight"), "doc_id")).alias("best")
    facts = buckets.groupBy("key").agg(F.count("*").alias("n"), best).where("n > 1")
    members = buckets.join(facts.select("key", "n", F.col("best.doc_id").alias("centre")), "key")
    small = members.where(F.col("n") <= SMALL_BUCKET)
    all_pairs = small.groupBy("key").agg(F.sort_array(F.collect_list("doc_id")).alias("ids")).select(
        F.explode(F.flatten(F.transform("ids", lambda a, i: F.transform(F.slice("ids", i + 2, SMALL_BUCKET), lambda b: F.struct(a.alias("a"), b.alias("b"))))))
    ).select("col.a", "col.b")
    large = members.where((F.col("n") > SMALL_BUCKET) & (F.col("doc_id") != F.col("centre")))
    to_centre = large.select(F.col("centre").alias("a"), F.col("doc_id").alias("b"))
    pairs = all_pairs.unionByName(to_centre).distinct()
    return _similar(pairs, sets)


def _texts_of(documents: DataFrame, ids: DataFrame) -> DataFrame:
    """doc_id and text of the documents whose doc_id is in ``ids``.

    A join by doc_id alone would shuffle every text. The hash slots of the
    wanted ids are broadcast first, so that few other texts are shuffled.
    """
    slot = F.pmod(F.xxhash64("doc_id"), F.lit(_SLOTS)).alias("slot")
    slots = ids.select(slot).distinct()
    likely = documents.select("doc_id", "text", slot).join(F.broadcast(slots), "slot", "left_semi")
    return likely.select("doc_id", "text").join(ids, "doc_id", "left_semi")


def _arcs(links: DataFrame) -> DataFrame:
    return links.select(F.col("a").alias("src"), F.col("b").alias("dst")).unionByName(links.select(F.col("b").alias("src"), F.col("a").alias("dst")))


def _links_between_classes(buckets: DataFrame, sets: DataFrame, classes: DataFrame) -> DataFrame:
    """Links (a, b) that the comparisons with centres can miss: between members of one
    larger bucket that are in different ``classes`` (node, label) so far.

    Only shingles that occur in several classes can be common to such a pair.
    They are ranked from rare to frequent. The rarest one that two documents
    share bounds their overlap: all else they share comes later in both
    rankings. Sets of sizes x and y with similarity s share s / (1 + s) * (x + y)
    shingles or more, so a pair meets only in a shingle with that many left
    in both documents, and the smaller one has it in its first places.
    """
    larger = buckets.join(buckets.groupBy("key").agg(F.count("*").alias("n")).where(F.col("n") > SMALL_BUCKET), "key")
    labelled = larger.join(classes.withColumnRenamed("node", "doc_id"), "doc_id", "left").withColumn("label", F.coalesce("label", "doc_id"))
    divided = labelled.groupBy("key").agg(F.min("label").alias("low"), F.max("label").alias("high")).where("low < high")
    members = labelled.join(divided, "key", "left_semi").select("doc_id", "label").distinct()
    shingles = stored(sets.join(members, "doc_id").select("doc_id", "label", F.size("shingles").alias("size"), F.explode("shingles").alias("shingle")), "near_open")
    spread = shingles.groupBy("shingle").agg(F.count("*").alias("n"), F.min("label").alias("low"), F.max("label").alias("high"))
    ranked = F.sort_array(F.collect_list(F.struct("n", "shingle")))["shingle"]  # one document's shingles
    shared = shingles.join(spread.where("low < high").select("shingle", "n"), "shingle").groupBy("doc_id", "label", "size").agg(ranked.alias("ranked"))
    rare = stored(
        shared.select("doc_id", "label", "size", F.size("ranked").alias("shared"), F.posexplode("ranked").alias("place", "shingle"))
        .withColumn("left", F.col("shared") - F.col("place"))
        .where(_enough(F.col("left"), F.col("size") * (1 + SIMILAR)))
        .drop("shared", "place"),
        "near_rare",
    )
    small, large = rare.where(_enough(F.col("left"), F.col("size") * 2)).alias("small"), rare.alias("large")
    possible = _enough(F.least("small.left", "large.left"), F.col("small.size") + F.col("large.size"))
    meeting = small.join(
        large,
        (F.col("small.shingle") == F.col("large.shingle")) & (F.col("small.size") <= F.col("large.size")) & (F.col("small.label") != F.col("large.label")) & possible,
    )
    one, other = F.col("small.doc_id"), F.col("large.doc_id")
    pairs = meeting.select(F.least(one, other).alias("a"), F.greatest(one, other).alias("b")).distinct()
    return _similar(stored(pairs, "near_meeting"), sets)


def _enough(common: Column, sizes: Column) -> Column:
    """Whether sets whose sizes add up to ``sizes`` can be similar with ``common`` shingles in common."""
    return common * (1 + SIMILAR) >= sizes * SIMILAR - 1e-6  # rounding must not lose a pair


def duplicate_classes(documents: DataFrame) -> DataFrame:
    """doc_id and ``class_id`` of every document: the smallest doc_id of its class.

    Two documents are linked if their texts are equal or their sets of
    five-word shingles have a Jaccard similarity of at least 0.8; classes are
    the connected groups. Words are compared as written. Texts that are null
    or hold no word are classes of their own. Only one of equal texts is
    compared further. A doc_id, number or string, names one text: repeated
    rows each get the class of that text, and a row without a doc_id has none.
    """
    text = F.col("text")
    keyed = documents.select("doc_id", F.when(F.regexp_like(text, F.lit(r"[^ \t-\r]")), F.md5(F.encode(text, "UTF-8"))).alias("digest"))
    keyed = stored(keyed.where(F.col("digest").isNotNull()), "text_digests")
    first = keyed.groupBy("digest").agg(F.min("doc_id").alias("first"), F.count("*").alias("n"))
    salts = 32  # a text that makes up much of the table is looked up in so many parts
    repeated = first.where("n > 1").withColumn("salt", F.explode(F.sequence(F.lit(0), F.lit(salts - 1))))
    copies = stored(
        keyed.withColumn("salt", F.pmod(F.xxhash64("doc_id"), F.lit(salts)).cast("int"))
        .join(repeated, ["digest", "salt"])
        .where(F.col("doc_id") != F.col("first"))
        .select("doc_id", "first")
        .dropDuplicates(["doc_id"]),
        "text_copies",
    )
    distinct = documents.select("doc_id", "text").join(copies.select("doc_id"), "doc_id", "left_anti")

    id_type = documents.schema["doc_id"].dataType.simpleString()
    keys = distinct.mapInArrow(_banded, f"doc_id {id_type}, keys array<long>")
    rows = stored(keys.select("doc_id", F.explode("keys").alias("key")), "near_keys")
    shared = rows.groupBy("key").agg(F.count("*").alias("n")).where("n > 1")
    found = rows.join(shared, "key")
    weight = found.groupBy("doc_id").agg(F.sum(F.log("n")).alias("weight"))
    buckets = stored(found.select("key", "doc_id").join(weight, "doc_id"), "near_buckets")
    members = _texts_of(documents, buckets.select("doc_id").distinct())
    sets = stored(members.mapInArrow(_sets, f"doc_id {id_type}, shingles array<long>"), "near_sets")

    links = _links(buckets, sets)
    groups = stored(connected_components(_arcs(links)), "near_groups")
    missed = _links_between_classes(buckets, sets, groups)
    if not missed.isEmpty():
        groups = stored(connected_components(_arcs(links.unionByName(missed))), "near_groups")
    groups = groups.withColumnRenamed("node", "first")
    return (
        documents.select("doc_id")
        .join(copies, "doc_id", "left")
        .withColumn("first", F.coalesce("first", "doc_id"))
        .join(groups, "first", "left")
        .select("doc_id", F.coalesce("label", "first").alias("class_id"))
    )


def first_of_class(documents: DataFrame) -> DataFrame:
    """The documents without near copies: of each class the one with the smallest doc_id stays."""
    dropped = duplicate_classes(documents).where(F.col("doc_id") != F.col("class_id")).select("doc_id")
    return documents.join(dropped, "doc_id", "left_anti").select(documents.columns)
