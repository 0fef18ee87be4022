"""Mixing sources to target weights by proportionate-fair scheduling.

Every source is cut into blocks of equal size. Block k of a source with
weight w is released at slot floor(k / w) and due by slot ceil((k + 1) / w);
filling each slot with the released block that is due first keeps every
source within one block of its weight at every point of the mix.
"""

from __future__ import annotations

import heapq
from math import gcd

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tagpulse.llm.common import running_total, slices_for, stored

BLOCK_CHARS = 16_384
CYCLE = 1_000  # slots per cycle: weights are rounded to thousandths


def fair_slots(shares: dict[str, int]) -> dict[str, list[int]]:
    """Slots of each source's blocks in one cycle of ``sum(shares.values())`` slots.

    The schedule repeats: after a cycle every source has had exactly its share.
    """
    total = sum(shares.values())
    released = {s: 0 for s in shares}
    coming = [(0, s) for s in sorted(shares)]
    heapq.heapify(coming)
    due: list[tuple[int, str]] = []
    slots: dict[str, list[int]] = {s: [] for s in shares}
    for slot in range(total):
        while coming and coming[0][0] <= slot:
            _, source = heapq.heappop(coming)
            released[source] += 1
            heapq.heappush(due, (-(-released[source] * total // shares[source]), source))
        _, source = heapq.heappop(due)
        slots[source].append(slot)
        if released[source] < shares[source]:
            heapq.heappush(coming, (released[source] * total // shares[source], source))
    return slots


def integer_shares(weights: dict[str, float], cycle: int = CYCLE) -> dict[str, int]:
    """Weights as whole slots of a cycle, at least one each, in lowest terms."""
    total = sum(weights.values())
    slots = max(cycle, 4 * len(weights))
    shares = {s: max(1, round(slots * w / total)) for s, w in weights.items()}
    divisor = gcd(*shares.values()) if shares else 1
    return {s: n // divisor for s, n in shares.items()}


def tempered_weights(documents: DataFrame, power: float = 0.7) -> dict[str, float]:
    """Weight of each source: its text length to a power under one, which lifts small sources."""
    sizes = documents.groupBy(_source()).agg(F.sum(_size()).alias("n")).collect()
    return {r["_source"]: float(r["n"]) ** power for r in sizes}


def _source() -> Column:
    return F.coalesce("source", F.lit("")).alias("_source")


def _size() -> Column:
    return F.coalesce(F.length("text"), F.lit(0)).cast("long") + 1


def schedule(documents: DataFrame, weights: dict[str, float], block_chars: int = BLOCK_CHARS) -> DataFrame:
    """The place of every document in the mix.

    Returns doc_id, source, ``block`` (of its source), ``slot`` (of the mix)
    and ``place`` (characters of its source before it). Reading by slot, then
    place, gives each source its weight to within one block, and one document
    where it crosses the block's end, until a source runs out; the others then
    go on in their proportions. No document is dropped or repeated. A null
    source counts as the source "", a null text as empty; sources missing from
    ``weights`` come after all others, since their weight is zero. The list of
    sources must fit the driver, as the weights do.
    """
    facts = stored(documents.select("doc_id", "source", _source(), _size().alias("_size")), "mix_sizes")
    return _scheduled(facts, ["doc_id"], weights, block_chars).select("doc_id", "source", "block", "slot", "place")


def _scheduled(rows: DataFrame, order: list[str], weights: dict[str, float], block_chars: int) -> DataFrame:
    """Add block, slot and place to rows with ``_source`` and ``_size``; each source's rows are shuffled by ``order``."""
    placed = running_total(rows, ["_source"], order, slices_for(rows.count()), F.col("_size"), name="place")
    shares = integer_shares({s: w for s, w in weights.items() if w > 0})
    cycle = sum(shares.values())
    table = rows.sparkSession.createDataFrame(
        [(s, len(slots), slots) for s, slots in fair_slots(shares).items()], "_source string, _share int, _slots array<int>"
    )
    last = F.lit(2**62)
    return (
        placed.withColumn("block", F.floor(F.col("place") / block_chars))
        .join(F.broadcast(table), "_source", "left")  # one row per source with a weight
        .withColumn("slot", F.coalesce(F.expr(f"(block div _share) * {cycle}L + get(_slots, int(block % _share))"), last))
    )


def mixed(documents: DataFrame, weights: dict[str, float], block_chars: int = BLOCK_CHARS) -> DataFrame:
    """The documents, all columns kept, sorted into the order of the mix.

    Whole rows are scheduled, so rows with a null or repeated doc_id stay as they are.
    """
    rows = documents.select(F.struct("*").alias("_document"), "doc_id", F.xxhash64("text").alias("_text"), _source(), _size().alias("_size"))
    order = _scheduled(rows, ["doc_id", "_text"], weights, block_chars)
    return order.orderBy("slot", "place", "doc_id").select("_document.*")
