"""Language identification by rank-order profiles of character n-grams.

A language's profile lists its most frequent letter n-grams by rank. A text
gets the language whose profile its own ranking is least out of place with.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PROFILE = 300  # n-grams per profile
SAMPLE = 1_000  # about so many training documents per language
UNDETERMINED = "und"


@lru_cache(1)
def letters() -> np.ndarray:
    """For every code point whether it is a letter."""
    return np.fromiter((chr(c).isalpha() for c in range(0x110000)), bool, 0x110000)


def ngrams(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Codes of the text's 1- to 3-grams of letters and single spaces, and their counts.

    Words are lower-cased and set between spaces. A code holds up to three
    21-bit code points.
    """
    points = np.frombuffer((" " + text.lower() + " ").encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.int64)
    letter = letters()[points]
    keep = letter.copy()
    keep[1:] |= letter[:-1]  # one space after each word
    keep[0] = True
    points = np.where(letter, points, 32)[keep]
    pairs = points[:-1] << 21 | points[1:]
    triples = pairs[:-1] << 21 | points[2:]
    return np.unique(np.concatenate([points[points != 32], pairs, triples]), return_counts=True)


def ranking(codes: np.ndarray, counts: np.ndarray, size: int = PROFILE) -> np.ndarray:
    """The most frequent codes, first rank first; ties go to the smaller code."""
    return codes[np.lexsort((codes, -counts))[:size]]


def train_profiles(labelled: DataFrame, sample: int = SAMPLE) -> dict[str, list[int]]:
    """Profile of each value of ``lang`` from the rows' ``text``.

    Fitted on about ``sample`` documents per language, drawn by row, so that
    one text repeated often cannot crowd out or lose its language; languages
    with fewer use all. Rows with a null text or language are
    ignored.
    """
    rows = labelled.where(F.col("text").isNotNull() & F.col("lang").isNotNull()).select("lang", "text")
    sizes = {r["lang"]: r["n"] for r in rows.groupBy("lang").agg(F.count("*").alias("n")).collect()}
    if not sizes:
        return {}
    share = F.create_map(*[F.lit(x) for lang, n in sizes.items() for x in (lang, min(1.0, sample / n))])
    chosen = rows.where(F.rand(seed=7) < F.get(F.array(share), F.lit(0))[F.col("lang")])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for language, text in zip(batch.column("lang"), batch.column("text"), strict=True):
                codes, counts = ngrams(text.as_py())
                columns = [pa.array([language.as_py()] * len(codes), pa.string()), pa.array(codes), pa.array(counts, pa.int64())]
                yield pa.RecordBatch.from_arrays(columns, ["lang", "code", "n"])

    totals = chosen.mapInArrow(count, "lang string, code long, n long").groupBy("lang", "code").agg(F.sum("n").alias("n"))
    best = totals.groupBy("lang").agg(
        F.expr(f"slice(sort_array(collect_list(struct(-n AS m, code))), 1, {PROFILE})").alias("top")
    )
    return {r["lang"]: [x["code"] for x in r["top"]] for r in best.select("lang", "top").collect()}


def identify(documents: DataFrame, profiles: dict[str, list[int]]) -> DataFrame:
    """Add ``lang_pred`` and ``score`` (0 to 1) from the whole ``text``.

    The distance to a profile is the sum, over the text's ranked n-grams, of
    how far their rank is from the profile's, with the profile's length for
    absent ones. The score is one minus the share of the greatest possible
    distance; equal distances go to the language first in the alphabet. Texts
    that are null or hold no letter are ``und`` with score 0, and so is every
    text if there are no profiles.
    """
    names = sorted(profiles)
    codes = np.unique(np.concatenate([np.array(profiles[n], np.int64) for n in names] or [np.empty(0, np.int64)]))
    ranks = np.full((len(names), len(codes) + 1), -1, np.int64)  # the last column: n-grams of no profile
    for i, name in enumerate(names):
        ranks[i, np.searchsorted(codes, np.array(profiles[name], np.int64))] = np.arange(len(profiles[name]))

    def judge(text: str | None) -> tuple[str, float]:
        if not names or not text:
            return UNDETERMINED, 0.0
        own = ranking(*ngrams(text))
        if not len(own) or own.max() <= 32 << 21 | 32:
            return UNDETERMINED, 0.0
        at = np.minimum(np.searchsorted(codes, own), len(codes) - 1)
        theirs = ranks[:, np.where(codes[at] == own, at, len(codes))]
        places = np.where(theirs < 0, PROFILE, np.abs(theirs - np.arange(len(own))))
        distances = places.sum(1)
        best = int(distances.argmin())
        return names[best], 1.0 - float(distances[best]) / (PROFILE * len(own))

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [judge(text.as_py()) for text in batch.column("text")]
            languages, scores = pa.array([f[0] for f in found], pa.string()), pa.array([f[1] for f in found], pa.float64())
            yield pa.RecordBatch.from_arrays([*batch.columns, languages, scores], [*batch.schema.names, "lang_pred", "score"])

    kept = documents.drop("lang_pred", "score")
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in kept.schema.fields)
    return kept.mapInArrow(predict, f"{columns}, lang_pred string, score double")
