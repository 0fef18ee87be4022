import random

import numpy as np
from pyspark.sql import functions as F

import corpus_pipeline
from tagpulse.llm import packing
from tagpulse.llm.common import stored
from tagpulse.llm.queries import default_tokenizer


def test_stages_keep_the_columns_and_the_clean_documents(spark, odd):
    docs = spark.read.parquet(f"{odd}/documents.parquet")
    columns, before = docs.columns, docs.count()
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, odd)
        assert docs.columns == columns
    assert 0.5 * before < docs.count() < before


def test_stages_leave_columns_with_clashing_names_alone(spark, odd):
    docs = spark.read.parquet(f"{odd}/documents.parquet").limit(150)
    clashing = {c: F.concat(F.lit(f"own {c} "), F.col("doc_id").cast("string")) for c in ("score", "lang_pred", "n_lines", "n_removed", "label", "place")}
    docs = stored(docs.withColumns(clashing), "test_documents")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stored(stage(spark, docs, odd), "test_documents")
        for row in docs.select("doc_id", *clashing).collect():
            assert tuple(row)[1:] == tuple(f"own {c} {row['doc_id']}" for c in clashing)


def test_run_packs_every_kept_document_once(spark, sf0001):
    rows = corpus_pipeline.run(spark, sf0001).collect()
    for doc in {r["doc_id"] for r in rows}:
        own = [r for r in rows if r["doc_id"] == doc]
        assert sum(r["length"] for r in own) == own[0]["doc_tokens"]


def test_packed_sequences_hold_the_tokens(spark):
    texts = [(1, "some words"), (1, "other words"), (None, "no id " * 3000), (4, None)]
    docs = stored(spark.createDataFrame(texts, "doc_id long, text string"), "test_documents")
    rows = corpus_pipeline.packed(spark, docs, "").collect()
    tokens = b"".join(r["ids"] for r in sorted(rows, key=lambda r: (r["sequence_id"], r["offset"])))
    encoder = packing.TextTokenizer(default_tokenizer())
    coded = [encoder.encode(t or "") for _, t in texts]
    assert sorted(np.frombuffer(tokens, "<u4")) == sorted([*np.frombuffer(b"".join(coded), "<u4"), *[packing.END_OF_DOCUMENT] * 4])
    assert all(len(r["ids"]) == 4 * r["length"] for r in rows)


def test_packed_sequences_follow_the_stored_order(spark):
    pick = random.Random(2)
    texts = [(pick.randrange(10**9), "word " * pick.choice([90, 400, 1100, 2500]), n) for n in range(600)]
    docs = stored(spark.createDataFrame(texts, "doc_id long, text string, n long").repartitionByRange(5, "n").sortWithinPartitions("n"), "test_documents")
    rows = corpus_pipeline.packed(spark, docs, "").collect()
    last = max(r["sequence_id"] for r in rows)
    position = {doc: n / 600 for doc, _, n in texts}
    away = [abs(r["sequence_id"] / last - position[r["doc_id"]]) for r in rows]
    assert np.mean(away) < 0.1  # a third if the order were lost
