"""Shards for multidimensional file pruning: rows sorted along a Hilbert curve.

Several metadata columns are quantised to a few levels each. The cell a row
falls into has an index on the Hilbert curve through all cells; neighbours on
the curve are neighbours in every dimension, so equal runs of the sorted rows
have narrow value ranges in all of them and a reader can skip most files.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tagpulse.llm.common import running_total, slices_for, stored

BITS = 4  # levels per dimension: 2 ** BITS


def order_key(field: T.StructField) -> Column:
    """A number that orders like the column: strings by their first seven bytes."""
    column = F.col(f"`{field.name}`")
    if isinstance(field.dataType, T.StringType):
        head = F.rpad(F.hex(F.substring(F.encode(column, "UTF-8"), 1, 7)), 14, "0")
        return F.conv(head, 16, 10).cast("double")
    return column.cast("double")


def hilbert_index(levels: list[str], bits: int = BITS) -> Column:
    """Index on the Hilbert curve of the cell with these integer coordinates.

    Skilling's method: undo the excess turns from the top bit down, take the
    Gray code, then interleave the bits.
    """
    n = len(levels)
    steps = F.array(*[F.struct(F.lit(1 << b).alias("q"), F.lit(i).alias("i")) for b in range(bits - 1, 0, -1) for i in range(n)])

    def turn(x: Column, step: Column) -> Column:
        low = step["q"] - 1
        here = F.get(x, step["i"])
        swap = (F.get(x, F.lit(0)).bitwiseXOR(here)).bitwiseAND(low)
        return F.when(
            here.bitwiseAND(step["q"]) != 0, F.transform(x, lambda v, j: F.when(j == 0, v.bitwiseXOR(low)).otherwise(v))
        ).otherwise(F.transform(x, lambda v, j: F.when((j == 0) != (j == step["i"]), v.bitwiseXOR(swap)).otherwise(v)))

    turned = F.aggregate(steps, F.array(*[F.col(c).cast("int") for c in levels]), turn)
    gray = F.aggregate(
        turned,
        F.array().cast("array<int>"),
        lambda done, v: F.concat(done, F.array(v.bitwiseXOR(F.coalesce(F.try_element_at(done, F.lit(-1)), F.lit(0))))),
    )

    def flipped(g: Column) -> Column:
        last = F.element_at(g, -1)
        mask = F.lit(0)
        for b in range(bits - 1, 0, -1):
            mask = mask.bitwiseXOR(F.when(last.bitwiseAND(F.lit(1 << b)) != 0, (1 << b) - 1).otherwise(0))
        return F.transform(g, lambda v: v.bitwiseXOR(mask))

    places = F.array(*[F.struct(F.lit(b).alias("b"), F.lit(i).alias("i")) for b in range(bits - 1, -1, -1) for i in range(n)])
    # A one-element array binds the intermediate coordinates once per row.
    return F.get(
        F.transform(
            F.transform(F.array(gray), flipped),
            lambda x: F.aggregate(
                places,
                F.lit(0).cast("long"),
                lambda index, p: index * 2 + F.call_function("shiftright", F.get(x, p["i"]), p["b"]).bitwiseAND(F.lit(1)),
            ),
        ),
        F.lit(0),
    )


def hilbert_shards(rows: DataFrame, key: str, dimensions: list[str], shards: int, bits: int = BITS) -> DataFrame:
    """Add ``shard`` (0 to ``shards`` - 1) and ``slot`` (0, 1, ... in its shard).

    Shards are runs of the rows in Hilbert order, with row counts at most one
    apart. ``dimensions`` are numeric or string columns (at most 16 bits
    together); each is cut at its quantiles. Null values take the lowest
    level. ``key`` orders the rows of one cell; rows with equal keys keep an
    arbitrary order among themselves. An empty table stays empty.
    """
    if len(dimensions) * bits > 16:
        raise ValueError("at most 16 bits over all dimensions, so that the list of cells stays small")
    fields = {f.name: f for f in rows.schema.fields}
    shares = [i / (1 << bits) for i in range(1, 1 << bits)]
    facts = rows.agg(
        F.count("*").alias("n"),
        *[F.percentile_approx(order_key(fields[d]), shares, 10_000).alias(f"q{i}") for i, d in enumerate(dimensions)],
    ).first()
    levels = [f"_level{i}" for i in range(len(dimensions))]

    def level(i: int, name: str) -> Column:
        above = [F.when(order_key(fields[name]) > F.lit(q), 1).otherwise(0) for q in facts[f"q{i}"] or []]
        return sum(above, F.lit(0)).cast("int")

    placed = rows.select("*", *[level(i, d).alias(levels[i]) for i, d in enumerate(dimensions)])
    # At most 2 ** 16 cells, whatever the number of rows.
    curve = Window.orderBy("_index").rowsBetween(Window.unboundedPreceding, -1)
    cells = (
        placed.groupBy(*levels)
        .agg(F.count("*").alias("_rows"))
        .withColumn("_index", hilbert_index(levels, bits))
        .withColumn("_first", F.coalesce(F.sum("_rows").over(curve), F.lit(0)))
        .drop("_rows", "_index")
    )
    total = max(facts["n"], 1)
    return (
        running_total(placed, levels, [key], slices_for(total), name="_in_cell")
        .join(F.broadcast(cells), levels)
        .withColumn("_rank", F.col("_first") + F.col("_in_cell"))
        .withColumn("shard", F.expr(f"int((_rank * {shards}L) div {total}L)"))
        .withColumn("slot", F.expr(f"_rank - (shard * {total}L + {shards - 1}L) div {shards}L"))
        .drop(*levels, "_first", "_in_cell", "_rank")
    )


def document_shards(documents: DataFrame, shards: int = 40) -> DataFrame:
    """Shard of every document by source, language, size and id.

    Returns doc_id, source, lang, ``size`` (UTF-8 bytes plus 16 for the row's
    fixed part), ``text_crc32``, ``shard`` and ``slot``. A null text counts as
    empty.
    """
    text = F.coalesce("text", F.lit(""))
    facts = documents.select(
        "doc_id", "source", "lang", (F.octet_length(text).cast("long") + 16).alias("size"), F.crc32(F.encode(text, "UTF-8")).alias("text_crc32")
    )
    return hilbert_shards(stored(facts, "shard_facts"), "doc_id", ["source", "lang", "size", "doc_id"], shards)


def write_shards(documents: DataFrame, placed: DataFrame, path: str) -> None:
    """Write the documents as one folder per shard, rows in slot order.

    ``placed`` holds doc_id, shard and slot. A shard larger than a task's
    share is written as several files, each a run of its slots.
    """
    (
        documents.join(placed.select("doc_id", "shard", "slot"), "doc_id")
        .repartitionByRange("shard", "slot")
        .sortWithinPartitions("shard", "slot")
        .drop("slot")
        .write.partitionBy("shard")
        .parquet(path)
    )
