"""The corpus operators applied to whole stored tables.

Every function takes (spark, data_dir) and returns the full result. Tables
are ``documents`` (doc_id, text, lang, source, n_chars), ``embeddings``
(vec_id, embedding) and ``pages`` (page_id, url).
"""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagpulse.llm import (
    centroids,
    collocations,
    language_id,
    line_dedup,
    mixing,
    near_dedup,
    outliers,
    packing,
    sharding,
    simhash,
    substring_dedup,
    topk,
    url_rules,
)
from tagpulse.llm.common import stored
from tagpulse.sources.tables import read_table

URL_RULES = [("net", "/", "block"), ("example.net", "/en/", "allow"), ("example.com", "/de/", "block"), ("org", "/fr/", "allow")]


def default_tokenizer() -> str:
    """The byte-level vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every piece of every document with its place in a training sequence of 2048 tokens.

    ``ids_crc32`` is the checksum of the piece's token ids, so a loader can
    prove that it cut the same tokens.
    """
    pieces = packing.token_pieces(read_table(spark, data_dir, "documents"), default_tokenizer())
    facts = pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens")
    return packing.assign_sequences(stored(facts, "pieces"))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five best inner products, over all other vectors, of each vector whose id is divisible by 50."""
    vectors = stored(topk.quantised(read_table(spark, data_dir, "embeddings"), "vec_id", "embedding"), "quantised")
    return topk.top_k(vectors, vectors.where("id % 50 = 0"), 5).select("query_id", F.col("rank").cast("int"), "vec_id", "score")


def line_deduplicated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the line blocks it shares with earlier ones."""
    return line_dedup.without_copied_lines(read_table(spark, data_dir, "documents")).select("doc_id", "n_lines", "n_removed", "text")


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The near-duplicate class of every document."""
    return near_dedup.duplicate_classes(read_table(spark, data_dir, "documents"))


def judged_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every page's URL judged by nested block and allow rules."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    return url_rules.judge_urls(read_table(spark, data_dir, "pages"), rules)


def mixed_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """The place of every document in a mix whose sources follow tempered weights."""
    documents = read_table(spark, data_dir, "documents")
    return mixing.schedule(documents, mixing.tempered_weights(documents))


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words left in every document once passages that occur earlier are removed, with a digest of them."""
    kept = substring_dedup.without_repeats(read_table(spark, data_dir, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2(F.encode("kept", "UTF-8"), 256).alias("kept_sha256"))


def hilbert_document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """The shard, of 40, and the slot in it of every document; row counts are at most one apart."""
    placed = sharding.document_shards(read_table(spark, data_dir, "documents"))
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"), "source", "lang"
    )


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from three quarters of them.

    The quarter held out, by a checksum of the id, shows the accuracy.
    """
    documents = read_table(spark, data_dir, "documents")
    held_out = F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(4)) == 2
    profiles = language_id.train_profiles(documents.where(~held_out))
    return language_id.identify(documents.select("doc_id", "text"), profiles).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text statistics of every document and whether it is kept."""
    return outliers.judge_quality(read_table(spark, data_dir, "documents")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"
    )


def frequent_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2,000 strongest phrases of two or three words of every language."""
    return collocations.collocations(read_table(spark, data_dir, "documents"))


def fingerprint_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """The SimHash fingerprint of every document, in hexadecimal, and the group it links to."""
    found = simhash.fingerprint_components(read_table(spark, data_dir, "documents"))
    return found.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def clustered_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every usable vector's cluster, of 16, and how tight the clusters are.

    The checksum of a cluster's centroid tells whether two runs agree.
    """
    vectors = stored(centroids.usable(read_table(spark, data_dir, "embeddings"), "vec_id", "embedding"), "vectors")
    found, final = centroids.cluster(vectors)
    found = stored(found, "clusters")
    spread = {r["cluster"]: r["inertia"] for r in found.groupBy("cluster").agg(F.sum("distance").alias("inertia")).collect()}  # a row per centroid
    facts = [(c, n, sum(spread.values()), hashlib.sha256(",".join(map(str, final[c].tolist())).encode()).hexdigest()) for c, n in spread.items()]
    table = spark.createDataFrame(facts, "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return found.withColumnRenamed("id", "vec_id").join(F.broadcast(table), "cluster").select("vec_id", "cluster", "distance", *table.columns[1:])
