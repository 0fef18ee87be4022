"""From raw documents to packed training sequences.

Each stage takes (spark, docs, data_dir), works on all rows the stage before
it kept, and returns a table with the columns of ``documents``; the last one
returns the packed pieces. Between stages the rows are written and reread.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tagpulse.llm import language_id, line_dedup, mixing, near_dedup, packing
from tagpulse.llm.common import stored, words_of
from tagpulse.llm.queries import default_tokenizer
from tagpulse.sources.tables import read_table


def _aside(docs: DataFrame, *used: str) -> DataFrame:
    """The documents with all other columns renamed, so that a stage's own columns replace none of them."""
    return docs.withColumnsRenamed({c: f"kept {c}" for c in docs.columns if c not in used})


def _back(docs: DataFrame, *used: str) -> list[Column]:
    """The original columns of documents set ``_aside``."""
    return [F.col(c if c in used else f"kept {c}").alias(c) for c in docs.columns]


def identified_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents without a recognisable language; fill in missing language codes."""
    own = _aside(docs, "text")
    judged = language_id.identify(own, language_id.train_profiles(docs)).where(F.col("lang_pred") != language_id.UNDETERMINED)
    found = judged.select(*_back(docs, "text"), F.col("lang_pred").alias("kept lang_pred"))
    return found.withColumn("lang", F.coalesce("lang", "kept lang_pred")).select(docs.columns)


def lines_once(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Delete line blocks that an earlier document holds; documents left without a word go."""
    shortened = line_dedup.without_copied_lines(_aside(docs, "doc_id", "text"))
    kept = shortened.where((F.col("n_removed") == 0) | (F.size(words_of(F.col("text"))) > 0))
    length = F.when(F.col("n_removed") > 0, F.length("text").cast("long")).otherwise(F.col("kept n_chars"))
    return kept.withColumn("kept n_chars", length).select(_back(docs, "doc_id", "text"))


def one_of_each_group(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the first document of every group of near copies."""
    return near_dedup.first_of_class(docs)


def mixed_to_weights(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Bring the documents into an order that follows the sources' target weights."""
    return mixing.mixed(docs, mixing.tempered_weights(docs))


def packed(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Place every document's tokens in sequences of 2048, which follow the order of the stored documents.

    The token ids stay with their pieces, but not on the way through the
    ranking: they are joined back by a number that each piece is stored with.
    """
    cut = packing.token_pieces(docs.withColumn("place", packing.stored_place()), default_tokenizer(), carried=("place",))
    pieces = stored(cut.withColumn("piece", F.monotonically_increasing_id()), "pieces")
    placed = packing.assign_sequences(pieces.drop("ids"), place="place")
    return placed.join(pieces.select("piece", "ids"), "piece").drop("piece", "place")


STAGES = [
    ("language", identified_language),
    ("lines", lines_once),
    ("near_duplicates", one_of_each_group),
    ("mix", mixed_to_weights),
    ("pack", packed),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the stored documents."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), f"corpus_{name}")
    return docs
