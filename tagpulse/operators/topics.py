"""Topic assignment from the topic dictionary.

Two matching modes:

* strict - a line is cleaned (``clean_text``), split on single spaces, and a
  token matches when its lower-case form equals a dictionary tag *as
  written*. Tags with capitals or digits therefore never match, and
  ``#cadence2025`` matches ``#cadence`` because digits are cleaned away.
* normalized - the hashtags of the whole post (``extract_hashtags``) are
  compared with the lower-cased dictionary, so case never matters.

In both modes the leftmost matching token decides, and a tag listed under
several topics goes to the topic with the smallest priority.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tagpulse.functions.text import clean_text, extract_hashtags
from tagpulse.operators.lookups import TopicDictionary
from tagpulse.operators.matching import TAGS, matched, topics_found


def topics_mentioned(posts: DataFrame, dictionary: TopicDictionary, keep: list) -> DataFrame:
    """``keep`` and ``topics``: all topics whose tags a post holds, sorted. A tag of two topics adds both."""
    found = matched(posts, keep, {TAGS: extract_hashtags("text")}, dictionary.all_tags())
    return found.withColumn("topics", F.array_sort(F.array_distinct(topics_found()))).drop("found")


def strict_live(tag) -> Column:
    """True when a dictionary tag can match in strict mode.

    The tag must equal its own lower-case form and contain nothing that
    cleaning removes or changes: no decimal digit, no apostrophe and no
    white-space character of the cleaner.
    """
    tag = F.col(tag) if isinstance(tag, str) else tag
    return (tag == F.lower(tag)) & (clean_text(tag) == tag) & ~F.contains(tag, F.lit(" "))
