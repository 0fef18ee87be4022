import random

import numpy as np
import pytest
import xxhash

from tagpulse.llm import simhash


def expected_fingerprint(text):
    words = (text or "").encode().lower().split()
    shingles = [b" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def expected_components(prints):
    label = list(range(len(prints)))
    for b in range(len(prints)):
        for a in range(b):
            if (prints[a] ^ prints[b]).bit_count() <= 3:
                old, new = max(label[a], label[b]), min(label[a], label[b])
                label = [new if x == old else x for x in label]
    return label


@pytest.mark.parametrize("crowd", [4, 8_192])
def test_components_equal_all_pairs(spark, monkeypatch, crowd):
    monkeypatch.setattr(simhash, "OWN", 8)
    monkeypatch.setattr(simhash, "CROWD", crowd)
    pick = random.Random(4)
    base = [f"w{pick.randrange(500)}" for _ in range(400)]
    texts = [None, "", " \n", "one", "ONE", "two words", "Á b c d", "á b c d"]
    for _ in range(120):  # invented copies that drift away from each other
        base[pick.randrange(400)] = f"edit{pick.randrange(99)}"
        texts.append(" ".join(base))
    texts += [" ".join(pick.choices(base, k=pick.randrange(1, 60))) for _ in range(80)] + [texts[20]] * 5
    prints = [expected_fingerprint(t) for t in texts]
    table = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, fingerprint string")
    rows = {r["doc_id"]: r for r in simhash.fingerprint_components(table).collect()}
    assert [rows[i]["fingerprint"] % 2**64 for i in range(len(texts))] == prints
    components = expected_components(prints)
    assert [rows[i]["component_id"] for i in range(len(texts))] == components
    assert 20 < len(set(components)) < len(texts) - 20


@pytest.mark.parametrize("blocks", [1, 5, 9, 21])
def test_neighbours_meet_at_the_own_anchor(blocks):
    draw, anchors = np.random.default_rng(1), simhash.Anchors(blocks)
    prints = draw.integers(0, 2**64, 60, np.uint64)
    near = prints.copy()
    for _ in range(3):
        near ^= np.uint64(1) << draw.integers(0, 64, 60, np.uint64)
    row, anchor, own = anchors.visited(prints)
    visits = set(zip(row.tolist(), anchor.tolist(), strict=True))
    assert len(visits) == len(row)
    row, anchor, own = anchors.visited(near)
    assert own.sum() == 60
    assert set(zip(row[own].tolist(), anchor[own].tolist(), strict=True)) <= visits


def test_no_documents(spark):
    assert simhash.fingerprint_components(spark.createDataFrame([], "doc_id long, text string")).collect() == []
