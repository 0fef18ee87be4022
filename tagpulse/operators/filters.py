"""Subscription filters over stored posts.

One subscription's tests are literal predicates, so its language test
(``lang IN (...)``) and box test (range comparisons) reach the Parquet scan as
pushed filters. All subscriptions together are a table that posts are joined
with, by language and hashtag or map cell.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tagpulse.functions.text import extract_hashtags
from tagpulse.operators.lookups import Subscription
from tagpulse.operators.matching import TAGS, entries, matched


CELL = 10  # degrees


def _cell(degrees, most: int) -> Column:
    return F.floor(F.greatest(F.least(degrees, F.lit(most)), F.lit(-most)) / CELL)


def _way(kind: str, key: Column) -> Column:
    return F.struct(F.lit(kind).alias("kind"), key.alias("key")).cast("struct<kind:string,key:string>")


def passing_subscriptions(posts: DataFrame, subscriptions: DataFrame, keep: list = ("post_id", "received_at")) -> DataFrame:
    """One row per (subscription, passing stored row): sub_id and ``keep`` columns.

    The subscriptions are indexed by what lets a post in: a language with a
    tracked tag, with a map cell that the box touches, or alone. Posts look up
    their own tags and cell, so the plan is the same for any number of
    subscriptions. A null language, tag or coordinate lets nothing in.
    """
    none = F.array().cast("array<struct<kind:string,key:string>>")
    box = F.col("box")
    columns = F.sequence(_cell(box["west"], 180), _cell(box["east"], 180))
    rows = F.sequence(_cell(box["south"], 90), _cell(box["north"], 90))
    cells = F.flatten(F.transform(columns, lambda x: F.transform(rows, lambda y: F.concat_ws(":", x, y))))
    tracked = F.array_compact(F.coalesce("track", F.array().cast("array<string>")))
    ways = F.concat(
        F.transform(tracked, lambda t: _way("tag", F.lower(t))),
        F.when((box["west"] <= box["east"]) & (box["south"] <= box["north"]), F.transform(cells, lambda c: _way("cell", c))).otherwise(none),
        F.when((F.size(tracked) == 0) & box.isNull(), F.array(_way("any", F.lit("")))).otherwise(none),
    )
    index = subscriptions.select("sub_id", "box", F.explode("languages").alias("lang"), ways.alias("ways"))
    index = index.select("sub_id", "box", "lang", F.inline("ways")).distinct()

    place = F.concat_ws(":", _cell(F.col("lon"), 180), _cell(F.col("lat"), 90))
    keys = F.concat(
        F.array(_way("any", F.lit(""))),
        F.transform(F.array_distinct(F.coalesce(extract_hashtags("text"), F.array().cast("array<string>"))), lambda t: _way("tag", t)),
        F.when(F.col("lon").isNotNull() & F.col("lat").isNotNull(), F.array(_way("cell", place))).otherwise(none),
    )
    asked = posts.where(F.col("lang").isNotNull()).select(F.monotonically_increasing_id().alias("_row"), *keep, "lang", "lon", "lat", keys.alias("_keys"))
    asked = asked.select("_row", F.struct(*keep).alias("_kept"), "lang", "lon", "lat", F.inline("_keys"))
    inside = F.col("lon").between(box["west"], box["east"]) & F.col("lat").between(box["south"], box["north"])
    passing = asked.join(index, ["lang", "kind", "key"]).where((F.col("kind") != "cell") | inside)
    return passing.groupBy("_row", "sub_id").agg(F.first("_kept").alias("_kept")).select("sub_id", "_kept.*")


def subscription_test_counts(posts: DataFrame, subscriptions: list) -> DataFrame:
    """Per subscription: rows kept by each test and by the whole subscription.

    One scan and one global aggregate (partial counts per task), then one
    row per subscription.
    """
    staged = posts.select("lang", "lon", "lat", "text", extract_hashtags("text").alias("_tags"))
    aggs, rows = [], []
    for s in subscriptions:
        i = s.sub_id
        track = s.track_test(F.col("_tags"))
        box = s.box_test()
        keyword = s.keyword_test("text")
        aggs += [
            F.count_if(s.language_test()).alias(f"lang_{i}"),
            (F.count_if(track) if track is not None else F.lit(0).cast("long")).alias(f"track_{i}"),
            (F.count_if(box) if box is not None else F.lit(0).cast("long")).alias(f"box_{i}"),
            F.count_if(s.passes(F.col("_tags"))).alias(f"kept_{i}"),
            (F.count_if(keyword) if keyword is not None else F.lit(None).cast("long")).alias(f"kw_{i}"),
        ]
        rows.append(
            F.struct(
                F.lit(i).cast("long").alias("sub_id"),
                F.col(f"lang_{i}").alias("language_kept"),
                F.col(f"track_{i}").alias("track_kept"),
                F.col(f"box_{i}").alias("box_kept"),
                F.col(f"kept_{i}").alias("kept"),
                F.col(f"kw_{i}").alias("keyword_kept"),
            )
        )
    totals = staged.agg(*aggs)
    return totals.select(F.explode(F.array(*rows)).alias("r")).select("r.*")


def tracked_mentions(posts: DataFrame, subscription: Subscription) -> DataFrame:
    """Mentions of each tracked tag (lower-cased) in the rows the subscription keeps."""
    staged = posts.select("lang", "lon", "lat", extract_hashtags("text").alias("_tags"))
    kept = staged.where(subscription.passes(F.col("_tags")))
    tracked = F.transform(F.lit(subscription.track or [""]), lambda t: F.lower(t))
    mentions = kept.select(F.explode(F.filter("_tags", lambda h: F.array_contains(tracked, h))).alias("hashtag"))
    return mentions.groupBy("hashtag").agg(F.count(F.lit(1)).alias("mentions"))


def substring_flags(posts: DataFrame, tags: DataFrame, keep: list) -> DataFrame:
    """``keep`` and ``flagged``: whether the lower-cased text contains any tag (column ``tag``),
    as written, as a plain substring; null for a null text.

    A tag can only start where its first character stands. There the text's
    prefixes of the lengths that tags have are looked up, so the work does not
    grow with the number of tags.
    """
    facts = tags.where(F.length("tag") > 0).agg(F.collect_set(F.substring("tag", 1, 1)).alias("first"), F.sort_array(F.collect_set(F.length("tag"))).alias("lengths")).first()
    if not facts.lengths:
        return posts.select(*keep, F.when(F.col("text").isNotNull(), F.lit(False)).alias("flagged"))
    first = "".join(f"\\x{{{ord(c):X}}}" for c in sorted(facts.first))
    starts = F.regexp_extract_all(F.lower("text"), F.lit(f"(?s)(?=([{first}].{{0,{facts.lengths[-1] - 1}}}))"), 1)
    prefixes = F.array_distinct(F.flatten(F.transform(starts, lambda s: F.transform(F.lit(facts.lengths), lambda n: F.substring(s, F.lit(1), n)))))
    known = entries(tags.select(F.col("tag").alias("key"), F.lit("").alias("topic")).distinct(), TAGS)
    found = matched(posts, [*keep, F.col("text").isNull().alias("_null")], {TAGS: prefixes}, known)
    return found.select(*keep, F.when(~F.col("_null"), F.size("found") > 0).alias("flagged"))
