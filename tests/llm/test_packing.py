import os
import zlib
from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer

from tagpulse.llm import cutting_stock, packing
from tagpulse.llm.common import stored

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.mark.parametrize("text", ["", " ", "a  b", "a \n b", "x\n\n  y ", "tab\t b", "it's, 12 34!! z", "\x1c b \x1fd", "é², è  ñ", " \r\n q", "a<|endoftext|>b"])
def test_ids_equal_the_tokenizers_library(text):
    reference = Tokenizer.from_file(TOKENIZER)
    ids = packing.TextTokenizer(TOKENIZER).encode(text)
    assert np.frombuffer(ids, "<u4").tolist() == reference.encode(text, add_special_tokens=False).ids


def test_ids_of_stored_documents(spark, sf0001):
    texts = [r["text"] or "" for r in spark.read.parquet(f"{sf0001}/documents.parquet").select("text").collect()]
    reference = Tokenizer.from_file(TOKENIZER)
    expected = [e.ids for e in reference.encode_batch(texts, add_special_tokens=False)]
    encoder = packing.TextTokenizer(TOKENIZER)
    assert [np.frombuffer(encoder.encode(text), "<u4").tolist() for text in texts] == expected


@pytest.mark.parametrize("lengths", [[], [7], [100] * 30, [60, 40, 33, 33, 33, 99, 1, 1, 1], list(range(1, 101))])
def test_patterns_use_up_the_demand(lengths):
    widths, demand = np.unique(np.array(lengths, int), return_counts=True)
    plan = cutting_stock.whole_patterns(widths, demand, 100)
    assert all(pattern @ widths <= 100 for pattern, _ in plan)
    assert sum((pattern * n for pattern, n in plan), np.zeros(len(widths))).tolist() == demand.tolist()
    assert sum(n for _, n in plan) <= -(-sum(lengths) // 100) + 1


def test_spread_patterns_fill_every_slot_once_and_evenly():
    plan = [(np.array([1, 0, 0]), 50), (np.array([0, 3, 1]), 20), (np.array([0, 1, 2]), 7), (np.array([0, 0, 5]), 1), (np.array([1, 1, 0]), 1)]
    spread, filled = packing.SpreadPatterns(plan), []
    for width in range(3):
        pieces = sum(pattern[width] * n for pattern, n in plan)
        sequence, slot = spread.locate(width, np.arange(pieces))
        assert abs(sequence - np.arange(pieces) * 79 / pieces).max() < 8
        filled += zip(sequence.tolist(), slot.tolist(), [width] * pieces, strict=True)
    held = [tuple(w for s, _, w in sorted(filled) if s == n) for n in range(79)]
    assert len({f[:2] for f in filled}) == len(filled)
    assert Counter(held) == Counter({tuple(np.repeat(np.arange(3), pattern).tolist()): n for pattern, n in plan})


def test_pieces_rebuild_every_document(spark):
    texts = [None, "", "one two", "same words", "same words", "long text of words, " * 900]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, length string")
    pieces = stored(packing.token_pieces(docs, TOKENIZER), "test_pieces")
    rows = packing.assign_sequences(pieces).collect()
    encoder = packing.TextTokenizer(TOKENIZER)
    for i, text in enumerate(texts):
        own = sorted((r for r in rows if r["doc_id"] == i), key=lambda r: r["start"])
        ids = encoder.encode(text or "") + b"\x01\0\0\0"
        assert zlib.crc32(b"".join(r["ids"] for r in own)) == zlib.crc32(ids)
        assert [r["start"] for r in own] == np.cumsum([0, *[r["length"] for r in own]])[:-1].tolist()
    for sequence in {r["sequence_id"] for r in rows}:
        held = sorted((r["offset"], r["length"]) for r in rows if r["sequence_id"] == sequence)
        assert [o for o, _ in held] == np.cumsum([0, *[n for _, n in held]])[:-1].tolist()
        assert sum(n for _, n in held) <= packing.CAPACITY


def test_no_documents(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert packing.assign_sequences(stored(packing.token_pieces(docs, TOKENIZER), "test_pieces")).collect() == []


def test_placing_pieces_starts_python_once(spark):
    """Every further Python step in a plan starts its own workers, whose memory adds up."""
    pieces = stored(spark.createDataFrame([(1, 0, 2048), (1, 2048, 5), (2, 0, 70)], "doc_id long, start long, length long"), "pieces")
    plan = packing.assign_sequences(pieces)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("ArrowEvalPython") == 1
