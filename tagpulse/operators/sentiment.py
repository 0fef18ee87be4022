"""Sentiment scores from the words of a post that the lexicon holds.

``word_sum`` is the project's scorer: the sum of the valences of the cleaned
tokens, reduced to a polarity of -1, 0 or +1.

``compound_score`` is a VADER-style model (Hutto and Gilbert, ICWSM 2014):
valences adjusted for capitals, degree words, negation, contrast and emphasis,
normalised to a compound score in [-1, 1]. It is VADER-style, not a copy of any
published implementation; its constants are parameters.

Both work on the array of matched words (``matching.words_found``), which is
much shorter than the post.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F


def word_sum(words: str) -> Column:
    """Sum of the matched words' valences, 0 without one."""
    return F.aggregate(words, F.lit(0.0), lambda total, w: total + F.coalesce(w["valence"], F.lit(0.0)))


def polarity(score) -> Column:
    """Sign of a score as INT: 1, 0 or -1, with no neutral band."""
    score = F.col(score) if isinstance(score, str) else score
    return F.signum(score).cast("int")


@dataclass(frozen=True)
class RuleConstants:
    """Constants of the rule-based model, as commonly published for VADER."""

    caps_increment: float = 0.733
    degree_decay: tuple = (1.0, 0.95, 0.9)
    exclamation_increment: float = 0.292
    max_exclamations: int = 4
    question_increment: float = 0.18
    max_questions: int = 3
    normalization_alpha: float = 15.0


DEFAULTS = RuleConstants()


def not_all_capitals(cleaned: str) -> Column:
    """Whether capitals stand out in a text. It reads the whole text, so compute it once per text, not per token."""
    return F.col(cleaned) != F.upper(cleaned)


def shouted(token: str, standing_out: str) -> Column:
    """Whether a token is in capitals, within a text where these stand out."""
    t = F.col(token)
    return F.col(standing_out) & (t == F.upper(t)) & (t != F.lower(t))


def emphasis(text: str, c: RuleConstants = DEFAULTS) -> Column:
    """What the exclamation and question marks of a text add to the size of its score."""
    t = F.col(text)
    exclamations = F.least(F.length(t) - F.length(F.replace(t, F.lit("!"), F.lit(""))), F.lit(c.max_exclamations))
    questions = F.length(t) - F.length(F.replace(t, F.lit("?"), F.lit("")))
    asked = F.when(questions > 1, F.least(questions, F.lit(c.max_questions)) * F.lit(c.question_increment)).otherwise(F.lit(0.0))
    return exclamations * F.lit(c.exclamation_increment) + asked


def compound_score(words: str, marks: Column, c: RuleConstants = DEFAULTS) -> Column:
    """VADER-style compound score in [-1, 1].

    A degree word scores 0 itself; a shouted word gains ``caps_increment`` in
    size. A degree word among the three tokens before shifts the size by its
    weight (decayed with distance, plus ``caps_increment`` when shouted); each
    negation among them multiplies by its weight. Words before the first
    contrast word are weighted by its ``before`` weight, words after it by its
    ``after`` weight. ``marks`` then adds to the size of a non-zero sum ``s``,
    which is normalised to ``s / sqrt(s^2 + alpha)``.
    """
    every = F.col(words)
    turn = F.get(F.filter(words, lambda w: w["before"].isNotNull()), 0)

    def distance(x: Column, i: Column, back: Column) -> tuple[Column, Column]:
        earlier = F.get(every, i - back)
        return earlier, x["at"] - earlier["at"]

    def value(x: Column, i: Column) -> Column:
        def shifted(v: Column, back: Column) -> Column:
            m, d = distance(x, i, back)
            s = m["degree"] * F.get(F.lit(list(c.degree_decay)), d - 1)
            s = s + F.when((s != 0) & m["loud"], F.signum(s) * F.lit(c.caps_increment)).otherwise(F.lit(0.0))
            return v + F.signum(v) * F.coalesce(s, F.lit(0.0))

        def negated(v: Column, back: Column) -> Column:
            m, d = distance(x, i, back)
            return v * F.coalesce(F.when(d <= len(c.degree_decay), m["negation"]), F.lit(1.0))

        own = F.when(x["degree"].isNull(), x["valence"])
        own = F.coalesce(own + F.when(x["loud"], F.signum(own) * F.lit(c.caps_increment)).otherwise(F.lit(0.0)), F.lit(0.0))
        backs = F.lit(list(range(1, len(c.degree_decay) + 1)))
        changed = F.aggregate(backs, F.aggregate(backs, own, shifted), negated)
        side = F.when(x["at"] < turn["at"], turn["before"]).when(x["at"] > turn["at"], turn["after"])
        return F.when(own != 0, changed * F.coalesce(side, F.lit(1.0))).otherwise(F.lit(0.0))

    total = F.aggregate(F.transform(words, value), F.lit(0.0), lambda sum_, x: sum_ + x)
    return F.aggregate(
        F.array(total), F.lit(0.0), lambda _, s: s + F.signum(s) * marks, lambda s: s / F.sqrt(s * s + F.lit(c.normalization_alpha))
    )
