"""One join for every lookup by word or hashtag, whatever the table's size.

Each unit (a post or a line) is split into its tokens, the tokens are joined
with the lookup table, and what they matched is gathered again per unit. Only a
row number and the columns that the caller keeps travel with the tokens, never
the text. Spark broadcasts a small lookup table; a large one is shuffled by
token, and adaptive execution splits the partition of a token that many posts
hold. Tokens that a short lookup table does not hold are left out before they
become rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tagpulse.functions.text import strip_ascii_punctuation
from tagpulse.operators.sentiment import shouted

TAGS, WORDS = "tag", "word"
SHORT = 10_000  # rows up to which a lookup table is short
# What a lookup table can say about a token.
ENTRY = {"topic": "string", "word": "string", "valence": "double", "degree": "double", "negation": "double", "before": "double", "after": "double"}


def entries(table: DataFrame, kind: str) -> DataFrame:
    """A lookup table with a ``key`` and some of the ``ENTRY`` columns, in the form that ``matched`` joins with."""
    values = [(F.col(name) if name in table.columns else F.lit(None).cast(type_)).alias(name) for name, type_ in ENTRY.items()]
    return table.select(F.lit(kind).alias("list"), "key", *values)


def short_list(table: DataFrame, column: str) -> list[str] | None:
    """The keys that a short lookup table may have, as written and in lower case; None for a longer table."""
    rows = table.select(column, F.lower(column)).limit(SHORT + 1).collect()
    return None if len(rows) > SHORT else sorted({key for row in rows for key in row if key is not None})


def _listed(token: Column, kind: str, known: list[str]) -> Column:
    """Whether ``known`` holds the token in lower case or, for a word, without the punctuation around it."""
    low = F.lower(token)
    return low.isin(known) | strip_ascii_punctuation(low).isin(known) if kind == WORDS else low.isin(known)


def _placed(tokens: Column, kind: str, offset: Column, known: list[str] | None) -> Column:
    """The tokens with their places, counted from ``offset``; only those that ``known`` holds, if given."""

    def place(token: Column, i: Column) -> Column:
        placed = F.struct((i + offset).alias("at"), F.lit(kind).alias("list"), token.alias("token"))
        return placed if known is None else F.when(_listed(token, kind, known), placed)

    placed = F.transform(tokens, place)
    return placed if known is None else F.array_compact(placed)


def matched(
    units: DataFrame, keep: list, keys: dict[str, Column], lookup: DataFrame, standing_out: Column | None = None, known: dict[str, list[str] | None] | None = None, needed: str | None = None
) -> DataFrame:
    """The ``keep`` columns of every unit and ``found``: what its keys matched, in their order.

    ``keys`` holds an array of tokens for ``TAGS``, ``WORDS`` or both, tags
    first; ``lookup`` is a union of ``entries``. Keys are compared in lower case.
    A word is looked up as written and without the ASCII punctuation around it;
    an entry found both ways appears twice, the written form first. A unit
    without keys, or with none that match, has an empty array.

    ``standing_out`` tells of each unit whether capitals mark a word as shouted.
    ``known`` lists all keys of a kind whose lookup table is short
    (``short_list``). Units that cannot match a token of the kind ``needed`` are
    left out, before the rest of their text is looked at.
    """
    known = known or {}
    if needed:
        listed = known.get(needed)
        units = units.where(F.size(keys[needed]) > 0 if listed is None else F.exists(keys[needed], lambda t: _listed(t, needed, listed)))
    out = F.lit(False) if standing_out is None else standing_out
    names = {kind: f"_{kind}s" for kind in keys}
    numbered = units.select(*keep, F.monotonically_increasing_id().alias("_unit"), out.alias("_out"), *[tokens.alias(names[kind]) for kind, tokens in keys.items()])  # before rows are multiplied
    kept = F.struct([c for c in numbered.columns if c not in ("_out", *names.values())]).alias("_kept")
    offsets = {TAGS: F.lit(0), WORDS: F.greatest(F.size(names[TAGS]), F.lit(0)) if TAGS in keys else F.lit(0)}
    placed = [F.coalesce(_placed(F.col(name), kind, offsets[kind], known.get(kind)), F.array()) for kind, name in names.items()]
    rows = numbered.select("_unit", "_out", kept, F.posexplode_outer(F.concat(*placed)).alias("_nth", "_key"))
    rows = rows.select("_unit", "_kept", "_nth", F.col("_key.at").alias("_at"), F.col("_key.list").alias("list"), shouted("_key.token", "_out").alias("loud"), F.lower("_key.token").alias("_low"))
    rows = rows.withColumn("_bare", F.when(F.col("list") == WORDS, strip_ascii_punctuation("_low")).otherwise(F.col("_low")))
    both = F.array(
        F.struct(F.col("_low").alias("key"), F.lit(False).alias("bare")),
        F.struct(F.col("_bare").alias("key"), F.lit(True).alias("bare")),
    )
    # A unit without keys must not meet all others like it in one task.
    alone = F.array(F.struct(F.coalesce("_low", F.concat(F.lit("\n"), F.col("_unit").cast("string"))).alias("key"), F.lit(True).alias("bare")))
    rows = rows.select("_unit", "_kept", "_nth", "_at", "list", "loud", F.inline(F.when(F.col("_low") != F.col("_bare"), both).otherwise(alone)))
    joined = rows.join(lookup.withColumn("_hit", F.lit(True)), ["list", "key"], "left")
    joined = joined.where(F.col("_hit") | (F.coalesce("_nth", F.lit(0)) == 0))  # the first row stays, so that no unit is lost
    hit = F.when(F.col("_hit"), F.struct(F.col("_at").alias("at"), "bare", "loud", "key", *ENTRY))
    found = joined.groupBy("_unit").agg(F.first("_kept").alias("_kept"), F.sort_array(F.collect_list(hit)).alias("found"))
    return found.select("_kept.*", "found").drop("_unit")


def topics_found(found: str = "found") -> Column:
    """Topics of the matched tags, in the order of the tags."""
    return F.transform(F.filter(found, lambda x: x["topic"].isNotNull()), lambda x: x["topic"])


def words_found(found: str = "found") -> Column:
    """One struct per matched word: its entry as written decides, else that of its bare form.

    Degree, negation and contrast only count for the bare form.
    """
    every = F.col(found)

    def merged(x: Column, i: Column) -> Column:
        written, after = F.get(every, i - 1), F.get(every, i + 1)
        first = F.coalesce((written["at"] == x["at"]) & written["valence"].isNotNull(), F.lit(False))
        return F.struct(
            x["at"].alias("at"),
            x["loud"].alias("loud"),
            F.when(first, written["word"]).otherwise(x["word"]).alias("word"),
            F.when(first, written["valence"]).otherwise(x["valence"]).alias("valence"),
            *[F.when(x["bare"], x[name]).alias(name) for name in ("degree", "negation", "before", "after")],
            (x["topic"].isNotNull() | F.coalesce(after["at"] == x["at"], F.lit(False))).alias("skip"),
        )

    return F.filter(F.transform(every, merged), lambda x: ~x["skip"])
