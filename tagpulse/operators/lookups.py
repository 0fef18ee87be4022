"""The lookup tables: topic dictionary, lexicon, valence modifiers and feed
subscriptions.

The first three may have any size: they stay DataFrames, and ``matching`` joins
posts with them. Single subscriptions become literal predicates, so that their
language and box tests reach the scan.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tagpulse.operators.matching import TAGS, WORDS, entries, short_list


@dataclass(frozen=True)
class TopicDictionary:
    """Topics and their tags: a table of topic, priority and tag."""

    table: DataFrame

    @cached_property
    def short_list(self) -> list[str] | None:
        return short_list(self.table, "tag")

    @cached_property
    def topics(self) -> list[str]:
        """Topic names in priority order, one per topic however many tags there are."""
        rows = self.table.groupBy("topic").agg(F.min("priority").alias("priority")).orderBy("priority", "topic").collect()
        return [r.topic for r in rows]

    def tags(self, strict: bool) -> DataFrame:
        """``key`` (the tag as written, or lower-cased) and its topic: of several, the one
        with the smallest priority, then the smallest name."""
        key = F.col("tag") if strict else F.lower("tag")
        return entries(self.table.groupBy(key.alias("key")).agg(F.min_by("topic", F.struct("priority", "topic")).alias("topic")), TAGS)

    def all_tags(self) -> DataFrame:
        """Every lower-cased tag with every topic that lists it."""
        return entries(self.table.select(F.lower("tag").alias("key"), "topic").distinct(), TAGS)


@dataclass(frozen=True)
class Lexicon:
    """Sentiment word list: a table of word (as written) and valence."""

    table: DataFrame

    @cached_property
    def short_list(self) -> list[str] | None:
        return short_list(self.table, "word")

    def words(self, modifiers: Modifiers | None = None) -> DataFrame:
        """``key``, word and valence, with what ``modifiers`` say about the same words."""
        words = self.table.select(F.col("word").alias("key"), "word", F.col("valence").cast("double").alias("valence"))
        return entries(words if modifiers is None else words.join(modifiers.words(), "key", "full"), WORDS)


@dataclass(frozen=True)
class Modifiers:
    """Words that change nearby sentiment: a table of word, kind and weight."""

    table: DataFrame

    @cached_property
    def short_list(self) -> list[str] | None:
        return short_list(self.table, "word")

    def words(self) -> DataFrame:
        """One row per word: its degree weight (a dampener's before a booster's), negation
        factor, and the factors for the words before and after it."""

        def weight(*kinds: str) -> Column:
            return F.max_by("weight", F.when(F.col("kind").isin(*kinds), F.col("kind")))

        return self.table.groupBy(F.col("word").alias("key")).agg(
            weight("booster", "dampener").alias("degree"),
            weight("negation").alias("negation"),
            weight("contrast_before").alias("before"),
            weight("contrast_after").alias("after"),
        )


@dataclass
class Subscription:
    """One feed subscription: languages AND (tracked tags OR location box)."""

    sub_id: int
    name: str | None
    track: list
    keywords: list | None
    languages: list
    box: dict | None

    @classmethod
    def from_row(cls, row) -> "Subscription":
        box = row.box.asDict() if row.box is not None else None
        return cls(
            int(row.sub_id),
            row.name,
            [t for t in (row.track or []) if t is not None],
            None if row.keywords is None else [k for k in row.keywords if k is not None],
            [x for x in (row.languages or []) if x is not None],
            box,
        )

    def language_test(self, lang="lang", pushable: bool = False) -> Column:
        """Exact language code match; null language fails.

        With ``pushable`` the bare ``IN`` predicate is returned (null for a
        null language), which the Parquet scan can evaluate; use it only in
        filter position, where null and false both drop the row.
        """
        lang = F.col(lang) if isinstance(lang, str) else lang
        if not self.languages:
            return F.lit(False)
        test = lang.isin(self.languages)
        return test if pushable else F.coalesce(test, F.lit(False))

    def box_test(self, lon="lon", lat="lat", pushable: bool = False) -> Column | None:
        """Bounds included; null coordinates are outside. None when the
        subscription has no box. ``pushable`` as for ``language_test``."""
        if self.box is None:
            return None
        lon = F.col(lon) if isinstance(lon, str) else lon
        lat = F.col(lat) if isinstance(lat, str) else lat
        b = self.box
        inside = (lon >= b["west"]) & (lon <= b["east"]) & (lat >= b["south"]) & (lat <= b["north"])
        return inside if pushable else F.coalesce(inside, F.lit(False))

    def track_test(self, hashtags: Column) -> Column | None:
        """None when the subscription tracks nothing.

        ``hashtags`` is the lower-cased hashtag array of the post; the tracked
        tags are lower-cased by Spark, so both sides use the same rules.
        """
        if not self.track:
            return None
        tracked = F.transform(F.lit(self.track), lambda t: F.lower(t))
        return F.coalesce(F.arrays_overlap(hashtags, tracked), F.lit(False))

    def tracked_tags(self) -> list[str]:
        """The tracked tags in lower case, each once."""
        return list(dict.fromkeys(t.lower() for t in self.track))

    def passes(self, hashtags: Column, lang="lang", lon="lon", lat="lat") -> Column:
        """Language AND (track OR box); without both, the language test alone."""
        either = [t for t in (self.track_test(hashtags), self.box_test(lon, lat)) if t is not None]
        test = self.language_test(lang)
        if either:
            alt = either[0] if len(either) == 1 else (either[0] | either[1])
            test = test & alt
        return test

    def keyword_test(self, text="text") -> Column | None:
        """Lower-cased text contains a lower-cased keyword as a plain substring."""
        if self.keywords is None:
            return None
        text = F.col(text) if isinstance(text, str) else text
        lowered = F.lower(text)
        if not self.keywords:
            return F.when(text.isNotNull(), F.lit(False))
        test = None
        for kw in self.keywords:
            hit = F.contains(lowered, F.lower(F.lit(kw)))
            test = hit if test is None else (test | hit)
        return test


def load_subscriptions(subscriptions: DataFrame) -> list:
    """All subscriptions, for reports with a few columns per subscription."""
    return [Subscription.from_row(r) for r in subscriptions.orderBy("sub_id").collect()]


def load_subscription(subscriptions: DataFrame, sub_id: int) -> Subscription:
    rows = subscriptions.where(F.col("sub_id") == F.lit(sub_id)).limit(2).collect()
    if len(rows) != 1:
        raise KeyError(f"subscription {sub_id} not found exactly once")
    return Subscription.from_row(rows[0])
