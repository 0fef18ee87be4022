import itertools
import random
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from tagpulse.llm import language_id, mixing, outliers, sharding, topk, url_rules


def test_top_k_equals_brute_force(spark):
    draw = np.random.default_rng(1)
    vectors = [(i, draw.normal(0, 0.3, 6).round(1).tolist()) for i in range(150)]
    vectors += [(200, vectors[0][1]), (250, None), (251, [1.0, None, 0.0, 0.0, 0.0, 0.0]), (252, [float("nan")] * 6), (253, []), (254, [0.5, 0.5]), (300, [0.5, 1.0])]
    table = topk.quantised(spark.createDataFrame(vectors, "id long, v array<float>"), "id", "v")
    rows = {r["id"]: np.array(r["vector"]) for r in table.collect()}
    assert set(rows) == {*range(150), 200, 254, 300}
    assert rows[3].tolist() == [int(np.floor(256 * float(np.float32(x)))) for x in vectors[3][1]]
    expected = set()
    for q in (i for i in rows if i % 50 == 0):
        others = sorted((-int(rows[q] @ v), i) for i, v in rows.items() if i != q and len(v) == len(rows[q]))[:5]
        expected |= {(q, rank, i, -score) for rank, (score, i) in enumerate(others, 1)}
    assert {tuple(r) for r in topk.top_k(table, table.where("id % 50 = 0"), 5).collect()} == expected


def test_nested_url_rules(spark, monkeypatch):
    monkeypatch.setattr(url_rules, "RANGE_ROWS", 3)
    rules = [("net", "/", "block"), ("example.net", "/en/", "allow"), ("org", "/fr/", "allow"), ("b.org", "/", "block"), ("", "/", "block")]
    urls = {
        "http://A.Example.NET/en/x?q": ("a.example.net", "/en/x", "example.net/en/", "allow"),
        "http://example.net/de/": ("example.net", "/de/", "net/", "block"),
        "http://badexample.net/en/": ("badexample.net", "/en/", "net/", "block"),
        "x://a.b.org/fr/1#/z": ("a.b.org", "/fr/1", "org/fr/", "allow"),  # the longer rule, though its host is shorter
        "x://a.b.org/de": ("a.b.org", "/de", "b.org/", "block"),
        "http://net": ("net", "", None, "allow"),
        "no scheme.net/": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    pages = spark.createDataFrame([(i, u, "z") for i, u in enumerate([*urls] * 3)], "page_id long, url string, verdict string")
    found = url_rules.judge_urls(pages, spark.createDataFrame(rules, "host string, path string, verdict string")).collect()
    assert {r["page_id"]: tuple(r)[1:] for r in found} == dict(enumerate([*urls.values()] * 3))


def test_large_components_are_searched_exactly(spark):
    rows = [(50, [3.0e6, 1.0]), (1, [2.0e6, 5.0]), (2, [2.0e6, 6.0]), (3, [-1.0, 0.5])]
    table = topk.quantised(spark.createDataFrame(rows, "id long, v array<double>"), "id", "v")
    found = topk.top_k(table, table.where("id = 50"), 3).collect()
    score = lambda v: 65536 * (3_000_000 * int(v[0]) + int(v[1]))
    assert [(r["vec_id"], r["score"]) for r in found[:2]] == [(2, score(rows[2][1])), (1, score(rows[1][1]))]


def test_rules_without_pages(spark):
    rules = spark.createDataFrame([(f"h{i}.org", "/", "block") for i in range(25_000)], "host string, path string, verdict string")
    pages = spark.createDataFrame([(1, "x://a.h7.org/")], "page_id long, url string")
    assert [r["rule"] for r in url_rules.judge_urls(pages, rules).collect()] == ["h7.org/"]
    assert url_rules.judge_urls(pages.limit(0), rules.limit(3)).collect() == []


def test_a_repeated_text_keeps_its_language(spark):
    rows = [("uno dos tres cuatro", "es")] * 5000 + [("one two three four", "en")] * 50
    profiles = language_id.train_profiles(spark.createDataFrame(rows, "text string, lang string"))
    assert set(profiles) == {"en", "es"}


def test_schedule_stays_within_one_block():
    shares = {"a": 5, "b": 3, "c": 1, "d": 1}
    slots = mixing.fair_slots(shares)
    assert sorted(itertools.chain(*slots.values())) == list(range(10))
    for source, own in slots.items():
        for end in range(11):
            assert abs(sum(s < end for s in own) - end * shares[source] / 10) < 1


def test_mix_keeps_all_documents_in_weighted_order(spark):
    docs = [(i, "x" * 9, "a" if i % 4 else "b") for i in range(200)] + [(900, None, None), (901, "", "other")]
    table = spark.createDataFrame(docs, "doc_id long, text string, source string")
    rows = mixing.mixed(table, {"a": 1.0, "b": 1.0}, block_chars=10).collect()
    assert Counter(r["doc_id"] for r in rows) == Counter(d[0] for d in docs)
    assert all(abs(sum(r["source"] == "a" for r in rows[:n]) - n / 2) <= 2 for n in range(90))
    assert {r["doc_id"] for r in rows[-2:]} == {900, 901}
    assert mixing.schedule(table.limit(0), mixing.tempered_weights(table)).collect() == []


def test_mix_keeps_rows_without_an_id_of_their_own(spark):
    docs = [(None, "no id", "a"), (None, "none either", "b"), (None, None, "b"), (7, "one", "a"), (7, "two", "a"), (7, "two", "a"), (8, "x", None)]
    table = spark.createDataFrame(docs, "doc_id long, text string, source string")
    assert Counter(map(tuple, mixing.mixed(table, {"a": 1.0, "b": 1.0}).collect())) == Counter(docs)


def test_hilbert_neighbours_are_neighbours(spark):
    cells = spark.createDataFrame(list(itertools.product(range(4), repeat=3)), ["x", "y", "z"])
    rows = cells.select("*", sharding.hilbert_index(["x", "y", "z"], 2).alias("h")).orderBy("h").collect()
    assert [r["h"] for r in rows] == list(range(64))
    assert all(sum(abs(a - b) for a, b in zip(p[:3], q[:3], strict=True)) == 1 for p, q in itertools.pairwise(rows))


def test_shards_are_even_and_slots_gapless(spark):
    docs = [(i, None if i % 7 == 0 else "é" * (i % 30), "en" if i % 3 else None, "s0" if i % 3 else f"s{i}") for i in range(103)]
    table = spark.createDataFrame(docs, "doc_id long, text string, lang string, source string")
    rows = sharding.document_shards(table, 8).collect()
    slots = {s: sorted(r["slot"] for r in rows if r["shard"] == s) for s in range(8)}
    assert all(own == list(range(len(own))) for own in slots.values())
    assert {len(own) for own in slots.values()} == {12, 13}
    assert {r["doc_id"]: r["size"] for r in rows} == {d[0]: 16 + len((d[1] or "").encode()) for d in docs}
    assert sharding.document_shards(table.limit(0), 8).collect() == []


def test_held_out_languages(spark, sf001):
    documents = spark.read.parquet(f"{sf001}/documents.parquet")
    tested = F.col("doc_id") % 4 == 0
    found = language_id.identify(documents.where(tested), language_id.train_profiles(documents.where(~tested)))
    rows = found.where(F.col("lang").isNotNull()).collect()
    assert np.mean([r["lang"] == r["lang_pred"] for r in rows]) > 0.97
    assert all(0 <= r["score"] <= 1 for r in rows)


def test_texts_without_letters_have_no_language(spark):
    odd = spark.createDataFrame([(0, None), (1, ""), (2, "12 34 !"), (3, "ab")], "doc_id long, text string")
    profiles = language_id.train_profiles(spark.createDataFrame([("ab ba", "x"), (None, "y"), ("c", None)], "text string, lang string"))
    assert [r["lang_pred"] for r in language_id.identify(odd, profiles).orderBy("doc_id").collect()] == ["und"] * 3 + ["x"]
    assert {r["lang_pred"] for r in language_id.identify(odd, {}).collect()} == {"und"}


def repeated(words):
    runs = Counter(tuple(words[i : i + 5]) for i in range(len(words) - 4))
    return len({i + k for i in range(len(words) - 4) if runs[tuple(words[i : i + 5])] > 1 for k in range(5)})


def test_statistics_and_outliers(spark):
    pick = random.Random(5)
    clean = [" ".join(pick.choices(["some", "words", "of", "usual", "length", "appear", "here", "now", "then", "again"], k=40)) for _ in range(120)]
    symbols = ["#$%& " * 3 + " ".join(f"<{pick.random()}>|" for _ in range(30)) for _ in range(3)]
    odd = [None, "", "one\ntwo\n\none\n \n \none", "a b c d e " * 6, "é ü\x0bx\u00a0y | a b c d e f g h"]
    texts = clean + symbols + odd
    table = spark.createDataFrame([(i, t, "en", None, "z") for i, t in enumerate(texts)], "doc_id long, text string, lang string, source string, kept string")
    rows = {r["doc_id"]: r for r in outliers.judge_quality(table).collect()}
    for i, text in enumerate(texts):
        words = [w.decode() for w in (text or "").encode().split()]
        lines = [line for line in (text or "").split("\n") if line.encode().split()]
        expected = (len(words), sum(map(len, words)), sum((text or "").count(c) for c in "#*$%&|<>"), len(lines) - len(set(lines)), repeated(words))
        r = rows[i]
        assert (r["n_words"], r["word_chars"], r["n_symbols"], r["n_dup_lines"], r["n_repeat_words"]) == expected
        assert r["base_failed"] == (len(words) < 10 or 100 * expected[4] > 20 * len(words))
        assert not (r["base_failed"] and r["kept"])
    assert all(rows[i]["kept"] or rows[i]["base_failed"] for i in range(len(clean)))
    assert not any(rows[len(clean) + i]["kept"] for i in range(3))
    assert outliers.judge_quality(table.limit(0)).collect() == []


def test_outliers_of_small_groups_are_found(spark):
    pick = random.Random(6)
    usual = ["some", "words", "of", "usual", "length", "appear", "here", "now", "then", "again"]
    clean, odd = lambda: " ".join(pick.choices(usual, k=40)), "".join(f"<#{i}$%&>| " for i in range(40))
    groups = [("en", "large")] * 90 + [("en", "small")] * 9 + [("xx", "small")] * 5 + [(None, None)] * 3
    docs = [(i, clean(), *group) for i, group in enumerate(groups)]
    docs += [(200, odd, "en", "small"), (201, odd, "xx", "small"), (202, odd, None, None), (203, odd, "yy", "alone")]
    rows = outliers.judge_quality(spark.createDataFrame(docs, "doc_id long, text string, lang string, source string")).collect()
    assert {r["doc_id"]: r["kept"] for r in rows} == {d[0]: d[0] < 200 for d in docs}
    assert all(r["distance"] is not None for r in rows)
