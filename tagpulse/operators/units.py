"""Scored units: a line (strict mode) or a whole post (normalized mode)
with its topic, sentiment score and polarity.

Topic and score come from one join of the unit's tokens with the dictionary
and the lexicon (``matching``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagpulse.functions.text import clean_text, extract_hashtags, frame_lines, split_tokens, word_tokens
from tagpulse.operators.lookups import Lexicon, Modifiers, TopicDictionary
from tagpulse.operators.matching import TAGS, WORDS, matched, topics_found, words_found
from tagpulse.operators.sentiment import compound_score, emphasis, not_all_capitals, polarity, word_sum


def posts_to_lines(posts: DataFrame, keep: list = (), text: str = "text") -> DataFrame:
    """One row per relay line of each stored row: ``keep`` columns, line_no, line."""
    return posts.select(*keep, F.posexplode(frame_lines(text)).alias("line_no", "line")).withColumn(
        "line_no", F.col("line_no").cast("int")
    )


def found_units(
    units: DataFrame, text: str, keep: list, dictionary: TopicDictionary | None, lexicon: Lexicon | None, modifiers: Modifiers | None = None, strict: bool = False, matched_only: bool = False
) -> DataFrame:
    """``keep``, ``_null`` (whether the text is), ``_emphasis`` and ``found`` of every unit.

    With ``matched_only`` units without a hashtag or token that may give them a topic are left out.
    """
    cleaned = units.withColumn("_cleaned", clean_text(text))
    keys, lookup = {}, None
    if dictionary is not None:
        keys[TAGS] = split_tokens("_cleaned") if strict else extract_hashtags(text)
        lookup = dictionary.tags(strict)
    if lexicon is not None:
        keys[WORDS] = word_tokens("_cleaned")
        words = lexicon.words(modifiers)
        lookup = words if lookup is None else lookup.unionByName(words)
    marks = emphasis(text) if modifiers else F.lit(0.0)
    known = {TAGS: dictionary.short_list} if dictionary is not None else {}
    if lexicon is not None:
        short = [table.short_list for table in (lexicon, modifiers) if table is not None]
        known[WORDS] = None if None in short else sum(short, [])
    return matched(
        cleaned,
        [*keep, F.col(text).isNull().alias("_null"), marks.alias("_emphasis")],
        keys,
        lookup,
        standing_out=not_all_capitals("_cleaned") if modifiers else None,
        known=known,
        needed=TAGS if matched_only else None,
    )


def _scored(
    units: DataFrame, text: str, keep: list, dictionary: TopicDictionary | None, lexicon: Lexicon | None, modifiers: Modifiers | None, strict: bool, matched_only: bool
) -> DataFrame:
    found = found_units(units, text, list(keep), dictionary, lexicon, modifiers, strict, matched_only and dictionary is not None)
    out = [c for c in found.columns if c not in ("_null", "_emphasis", "found")]
    if dictionary is not None:
        found = found.withColumn("topic", F.get(topics_found(), 0))
        out.append("topic")
        if matched_only:
            found = found.where(F.col("topic").isNotNull())
    if lexicon is not None:
        found = found.withColumn("_words", words_found())
        score = compound_score("_words", F.col("_emphasis")) if modifiers else word_sum("_words")
        found = found.withColumn("score", F.when(~F.col("_null"), score)).withColumn("polarity", polarity("score"))
        out += ["score", "polarity"]
    return found.select(*out)


def strict_units(
    lines: DataFrame, dictionary: TopicDictionary | None, lexicon: Lexicon | None, keep: list = (), line: str = "line", matched_only: bool = False
) -> DataFrame:
    """Lines with their strict topic and, given a lexicon, score and polarity.

    With ``matched_only`` lines without a topic are dropped.
    """
    return _scored(lines, line, keep, dictionary, lexicon, None, True, matched_only)


def normalized_units(
    posts: DataFrame,
    dictionary: TopicDictionary | None,
    lexicon: Lexicon | None,
    keep: list = (),
    text: str = "text",
    matched_only: bool = False,
    modifiers: Modifiers | None = None,
) -> DataFrame:
    """Whole posts with their normalized topic and, given a lexicon, score and polarity.

    With ``matched_only`` posts without a topic are dropped. With ``modifiers``
    the score is the rule-based compound score, else the sum of valences.
    """
    return _scored(posts, text, keep, dictionary, lexicon, modifiers, False, matched_only)
