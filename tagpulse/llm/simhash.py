"""Near-duplicate documents by SimHash fingerprints and anchor points.

Anchors are the words of a covering code: the 64 bits of a fingerprint are cut
into blocks, and an anchor has each block all zeros or all ones. The majority
of every block names a fingerprint's own anchor, never further away than the
code's covering radius. A fingerprint also visits all anchors that can be the
own one of a neighbour; these lie within the covering radius plus the
threshold. So two neighbours meet at an anchor, and comparing the own
fingerprints of each anchor with its visitors finds every link.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagpulse.llm.common import stored
from tagpulse.operators.graph import connected_components

BITS = 64
SHINGLE = 3
SEED = 42
THRESHOLD = 3  # differing bits up to which fingerprints link
OWN = 512  # fingerprints per anchor, about
CROWD = 8_192  # own fingerprints from which an anchor's visitors are dealt to several tasks
_COMPARED = 1 << 20  # pairs compared at once


def fingerprint(text: str | None) -> int:
    """SimHash of a text: a bit is set if it is in over half the hashes of its three-word shingles.

    A-Z count as a-z; words are runs without ASCII white space. A text of one
    or two words is one shingle; one without words has fingerprint zero.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    shingles = zip(*[words[i:] for i in range(min(SHINGLE, len(words)))], strict=False)
    hashes = np.fromiter((xxhash.xxh64_intdigest(b" ".join(s), SEED) for s in shingles), np.uint64)
    ones = np.zeros(BITS, np.int64)
    for at in range(0, len(hashes), 65_536):
        ones += np.unpackbits(hashes[at : at + 65_536].astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


class Anchors:
    """The covering code with 2 ** ``blocks`` anchors, each known by one bit per block."""

    def __init__(self, blocks: int) -> None:
        ends = np.arange(blocks + 1) * BITS // blocks
        self.sizes = np.diff(ends)
        self.masks = np.array([(1 << int(b)) - (1 << int(a)) for a, b in zip(ends, ends[1:], strict=False)], np.uint64)

    def visited(self, prints: np.ndarray, threshold: int = THRESHOLD) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Position of the fingerprint, anchor, and whether it is the fingerprint's own, for all visits."""
        ones = np.bitwise_count(prints[:, None] & self.masks).astype(np.int64)
        majority = self.sizes // 2 + 1
        own = ((ones >= majority) << np.arange(len(self.sizes))).sum(1)
        flips = np.where(ones >= majority, ones - majority + 1, majority - ones)  # differing bits that turn a block over
        row, anchor, left = np.arange(len(prints)), own, np.full(len(prints), threshold)
        for b in range(len(self.sizes)):
            turned = left >= flips[row, b]
            row, anchor, left = (
                np.concatenate([row, row[turned]]),
                np.concatenate([anchor, anchor[turned] ^ (1 << b)]),
                np.concatenate([left, left[turned] - flips[row[turned], b]]),
            )
        return row, anchor, anchor == own[row]


def linked(prints: np.ndarray, own: np.ndarray, threshold: int = THRESHOLD) -> tuple[np.ndarray, np.ndarray]:
    """A forest of links that connects what all links between own and other fingerprints connect."""
    label = np.arange(len(prints))
    mine = np.flatnonzero(own)
    step = max(1, _COMPARED // max(1, len(prints)))
    for at in range(0, len(mine), step):
        near = np.bitwise_count(prints[mine[at : at + step], None] ^ prints) <= threshold
        for row in np.flatnonzero(near.sum(1) > 1):  # each is near to itself
            groups = label[near[row]]
            if (groups != groups[0]).any():
                label[np.isin(label, groups)] = groups.min()
    joined = np.flatnonzero(label != np.arange(len(prints)))
    return prints[joined], prints[label[joined]]


def fingerprints(documents: DataFrame) -> DataFrame:
    """doc_id and fingerprint (its 64 bits as a long) of every document."""

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.fromiter((fingerprint(text.as_py()) for text in batch.column("text")), np.uint64, batch.num_rows)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(found.view(np.int64))], ["doc_id", "fingerprint"])

    id_type = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(judge, f"doc_id {id_type}, fingerprint long")


def links(prints: DataFrame) -> DataFrame:
    """Links (a, b) that connect all distinct ``fingerprint`` values with at most three differing bits.

    The number of anchors follows that of the fingerprints, so an anchor has
    about ``OWN`` of its own. The visitors of a crowded anchor are dealt to
    several tasks, which all get its own fingerprints.
    """
    blocks = min(21, max(1, (prints.count() // OWN).bit_length()))

    def visit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        anchors = Anchors(blocks)
        for batch in batches:
            values = batch.column("fingerprint").to_numpy().view(np.uint64)
            for at in range(0, len(values), 4_096):
                row, anchor, own = anchors.visited(values[at : at + 4_096])
                columns = [pa.array(anchor, pa.int32()), pa.array(values[at + row].view(np.int64)), pa.array(own)]
                yield pa.RecordBatch.from_arrays(columns, ["anchor", "fingerprint", "own"])

    def compare(table: pa.Table) -> pa.Table:
        values, own = table.column("fingerprint").to_numpy().view(np.uint64), table.column("own").to_numpy()
        a, b = linked(values, own)
        return pa.table({"a": a.view(np.int64), "b": b.view(np.int64)})

    visits = prints.mapInArrow(visit, "anchor int, fingerprint long, own boolean")
    crowded = visits.where("own").groupBy("anchor").agg(F.ceil(F.count("*") / CROWD).cast("int").alias("parts")).where("parts > 1")
    parts = F.coalesce("parts", F.lit(1))
    one = F.pmod(F.xxhash64("fingerprint"), parts).cast("int")
    dealt = visits.join(crowded, "anchor", "left").select(
        "anchor", "fingerprint", "own", F.explode(F.when(F.col("own"), F.sequence(F.lit(0), parts - 1)).otherwise(F.array(one))).alias("part")
    )
    return dealt.groupBy("anchor", "part").applyInArrow(compare, "a long, b long").distinct()


def fingerprint_components(documents: DataFrame) -> DataFrame:
    """doc_id, fingerprint and component_id of every document.

    Documents link if their fingerprints differ in at most three bits;
    ``component_id`` is the smallest doc_id that links lead to, the document's
    own included. Texts that are null or hold no word have fingerprint zero and
    link like others. One row per input row; a null doc_id never names a
    component unless all ids in it are null.
    """
    judged = stored(fingerprints(documents), "fingerprints")
    prints = stored(judged.groupBy("fingerprint").agg(F.min("doc_id").alias("first")), "distinct_fingerprints")
    found = stored(links(prints.select("fingerprint")), "fingerprint_links")
    arcs = found.select(F.col("a").alias("src"), F.col("b").alias("dst")).unionByName(found.select(F.col("b").alias("src"), F.col("a").alias("dst")))
    labels = connected_components(arcs).withColumnRenamed("node", "fingerprint")
    grouped = stored(prints.join(labels, "fingerprint"), "fingerprint_groups")
    smallest = grouped.groupBy("label").agg(F.min("first").alias("smallest"))
    joined = grouped.join(smallest, "label").select("fingerprint", "smallest")
    components = prints.join(joined, "fingerprint", "left").select("fingerprint", F.coalesce("smallest", "first").alias("component_id"))
    return judged.join(components, "fingerprint").select("doc_id", "fingerprint", "component_id")
