"""Quality rules by robust multivariate outlier detection.

Documents are described by a few text statistics. Per language and source a
minimum-covariance-determinant estimate finds the centre and spread of the
typical documents, untouched by the odd ones; documents far from it in
Mahalanobis distance are rejected. Groups too small for an estimate of their
own are judged by that of their language, small languages by that of all documents.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tagpulse.functions.text import let
from tagpulse.llm.common import WORD_SPACE, stored, words_of

SYMBOLS = "#*$%&|<>"
WINDOW = 5
# Transformed statistics, each with the least standard deviation it is given:
# most documents have no symbols or repeats at all, and a spread of zero would
# make the first one an outlier.
FEATURES = {"mean_word_length": 0.1, "symbol_share": 0.1, "dup_line_share": 0.1, "repeat_share": 0.1}
SUBSET = 0.75  # share of a group that the estimate rests on
LEAST_GROUP = 50  # smaller groups are judged by the estimate of a wider one
# Squared distance from which a document is rejected: beyond it lies one in
# 200,000 typical documents, by the chi-square distribution with four degrees of freedom.
CUTOFF = 30.0
MEDIAN_CHI2 = 3.357  # median of the chi-square distribution with four degrees of freedom


def repeated_words(words: Column) -> Column:
    """How many words lie in five-word windows that occur at least twice in the text."""

    def covered(hashes: Column) -> Column:
        def twice(ranked: Column) -> Column:
            def same(e: Column, i: Column) -> Column:
                before, after = F.get(ranked, i - 1)["h"], F.get(ranked, i + 1)["h"]
                return F.coalesce(before == e["h"], F.lit(False)) | F.coalesce(after == e["h"], F.lit(False))

            return F.sort_array(F.transform(F.filter(ranked, same), lambda e: e["at"]))

        starts = let(F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("at")))), twice)
        counted = F.aggregate(
            starts,
            F.struct(F.lit(0).alias("n"), F.lit(0).alias("end")),
            lambda a, s: F.struct((a["n"] + s + WINDOW - F.greatest(s, a["end"])).alias("n"), (s + WINDOW).alias("end")),
        )["n"]
        return F.when(F.size(F.array_distinct(hashes)) < F.size(hashes), counted).otherwise(0)

    windows = F.transform(F.sequence(F.lit(0), F.size(words) - WINDOW), lambda i: F.xxhash64(*[F.get(words, i + k) for k in range(WINDOW)]))
    return F.when(F.size(words) > WINDOW, let(windows, covered)).otherwise(0)


def text_statistics(documents: DataFrame) -> DataFrame:
    """doc_id, lang, source and the statistics of each whole text (all long; 0 for a null text)."""
    text = F.coalesce("text", F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: F.length(F.translate(line, WORD_SPACE, "")) > 0)
    statistics = let(
        words_of(F.col("text")),
        lambda words: F.struct(F.size(words).cast("long").alias("n_words"), repeated_words(words).cast("long").alias("n_repeat_words")),
    )
    dup_lines = let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x)))
    return stored(
        documents.select(
            "doc_id",
            "lang",
            "source",
            F.length(F.translate(text, WORD_SPACE, "")).cast("long").alias("word_chars"),
            (F.length(text) - F.length(F.translate(text, SYMBOLS, ""))).cast("long").alias("n_symbols"),
            dup_lines.cast("long").alias("n_dup_lines"),
            statistics.alias("w"),
        ),
        "text_statistics",
    ).select("doc_id", "lang", "source", "w.n_words", "word_chars", "n_symbols", "n_dup_lines", "w.n_repeat_words")


def _distance(features: list[str]) -> Column:
    """Squared Mahalanobis distance from the columns ``m_<feature>`` (centre) and
    ``l_<i>_<j>`` (lower Cholesky factor of the covariance), by forward substitution."""
    solved: list[Column] = []
    for i, f in enumerate(features):
        rest = F.col(f) - F.col(f"m_{f}")
        for j, z in enumerate(solved):
            rest = rest - F.col(f"l_{i}_{j}") * z
        solved.append(rest / F.col(f"l_{i}_{i}"))
    return sum((z * z for z in solved), F.lit(0.0))


def _with_factor(estimates: DataFrame, features: list[str]) -> DataFrame:
    """Replace the covariances ``c_<i>_<j>`` by their Cholesky factor."""
    out = estimates
    for i in range(len(features)):
        for j in range(i + 1):
            rest = F.col(f"c_{i}_{j}") - sum((F.col(f"l_{i}_{k}") * F.col(f"l_{j}_{k}") for k in range(j)), F.lit(0.0))
            out = out.withColumn(f"l_{i}_{j}", F.sqrt(F.greatest(rest, F.lit(1e-6))) if i == j else rest / F.col(f"l_{j}_{j}"))
    return out.drop(*[f"c_{i}_{j}" for i in range(len(features)) for j in range(i + 1)])


def robust_estimates(rows: DataFrame, group: list[str], features: dict[str, float], rounds: int = 3) -> DataFrame:
    """Centre, spread and median distance of each group, for ``robust_distance``.

    ``features`` maps each column to its least standard deviation; ``group``
    columns must not be null. Starting from medians, every round keeps the
    share ``SUBSET`` of each group that lies nearest to the estimate and takes
    mean and covariance of those rows, which never raises the determinant.
    """
    names = list(features)
    pairs = [(i, j) for i in range(len(names)) for j in range(i + 1)]

    def kept(estimates: DataFrame) -> DataFrame:  # one row per group, in one small file
        return stored(_with_factor(estimates, names).repartition(1), "group_estimates")

    start = rows.groupBy(*group).agg(*[F.percentile_approx(f, 0.5).alias(f"m_{f}") for f in names])
    estimates = kept(start.select("*", *[F.lit(features[names[i]] ** 2 if i == j else 0.0).alias(f"c_{i}_{j}") for i, j in pairs]))
    for _ in range(rounds):
        near = rows.join(estimates, group).withColumn("_d", _distance(names)).select(*group, *names, "_d")
        limits = stored(near.groupBy(*group).agg(F.percentile_approx("_d", SUBSET).alias("_limit")).repartition(1), "group_limits")
        subset = near.join(limits, group).where(F.col("_d") <= F.col("_limit"))
        estimates = kept(
            subset.groupBy(*group).agg(
                *[F.avg(f).alias(f"m_{f}") for f in names],
                *[(F.covar_pop(names[i], names[j]) + (features[names[i]] ** 2 if i == j else 0.0)).alias(f"c_{i}_{j}") for i, j in pairs],
            )
        )
    medians = rows.join(estimates, group).withColumn("_d", _distance(names)).groupBy(*group).agg(F.percentile_approx("_d", 0.5).alias("_median"))
    return stored(estimates.join(medians, group).repartition(1), "group_scales")


def robust_distance(rows: DataFrame, estimates: DataFrame, group: list[str], features: dict[str, float]) -> DataFrame:
    """Add ``distance``: each row's squared robust distance from the estimate of its group.

    It is scaled so that the median distance is that of normal data.
    """
    # Never shrink the spread: groups of near-identical documents have tiny medians.
    factor = F.greatest(F.col("_median") / MEDIAN_CHI2, F.lit(1.0))
    return rows.join(estimates, group).withColumn("distance", _distance(list(features)) / factor).select(*rows.columns, "distance")


def _wider_groups(rows: DataFrame) -> DataFrame:
    """For each ``_names`` (language and source): how many of the names make up the group
    that judges it (``level``), and those of all groups that its rows help to estimate (``levels``)."""
    sizes = stored(rows.groupBy("_names").agg(F.count("*").alias("n")).withColumn("_language", F.slice("_names", 1, 1)).repartition(1), "group_sizes")
    languages = sizes.groupBy("_language").agg(F.sum("n").alias("n_language"), F.min("n").alias("least"))
    some_rare = not languages.where(F.col("n_language") < LEAST_GROUP).isEmpty()
    large, common = F.col("n") >= LEAST_GROUP, F.col("n_language") >= LEAST_GROUP
    levels = F.array(F.when(large, 2), F.when(common & (F.col("least") < LEAST_GROUP), 1), F.lit(0 if some_rare else None).cast("int"))
    judged = sizes.join(languages, "_language").select("_names", F.when(large, 2).when(common, 1).otherwise(0).alias("level"), F.array_compact(levels).alias("levels"))
    return stored(judged.repartition(1), "group_levels")


def judge_quality(documents: DataFrame) -> DataFrame:
    """Statistics and verdict of every document.

    ``base_failed``: under 10 words, or more than a fifth of the words lie in
    repeated five-word windows. ``kept``: false for those and for outliers of
    their language and source, which are estimated from the other documents.
    With under ``LEAST_GROUP`` such documents, all those of the language give
    the estimate, or else those of all languages. Null languages and sources
    form groups of their own. One row per input row; an empty table gives none.
    """
    facts = text_statistics(documents)
    failed = (F.col("n_words") < 10) | (F.col("n_repeat_words") * 100 > F.col("n_words") * 20)
    words = F.greatest(F.col("n_words"), F.lit(1))
    described = facts.select(
        "*",
        failed.alias("base_failed"),
        F.array(*[F.coalesce(F.concat(F.lit("="), c), F.lit("")) for c in ("lang", "source")]).alias("_names"),
        F.log(F.greatest(F.col("word_chars"), F.lit(1)) / words).alias("mean_word_length"),
        F.sqrt(F.col("n_symbols") / words).alias("symbol_share"),
        F.sqrt(F.col("n_dup_lines") / words).alias("dup_line_share"),
        F.sqrt(F.col("n_repeat_words") / words).alias("repeat_share"),
    )
    typical = described.where(~F.col("base_failed"))
    placed = typical.join(_wider_groups(typical), "_names")
    helped = placed.select("_names", *FEATURES, F.explode("levels").alias("level"))
    samples = stored(helped.select(F.slice("_names", 1, F.col("level")).alias("_group"), *FEATURES), "group_samples")
    estimates = robust_estimates(samples, ["_group"], FEATURES)
    judged = robust_distance(placed.withColumn("_group", F.slice("_names", 1, F.col("level"))), estimates, ["_group"], FEATURES)
    out = [*facts.columns, "base_failed"]
    passed = judged.select(*out, (F.col("distance") <= CUTOFF).alias("kept"), "distance")
    rejected = described.where("base_failed").select(*out, F.lit(False).alias("kept"), F.lit(None).cast("double").alias("distance"))
    return passed.unionByName(rejected)
