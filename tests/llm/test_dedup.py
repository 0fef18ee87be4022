import random
from collections import Counter

import pytest

from tagpulse.llm import line_dedup, near_dedup, substring_dedup

SCHEMA = "doc_id long, text string, label string, n_lines string"


def corpus(spark, texts):
    return spark.createDataFrame([(i, t, "x", "y") for i, t in enumerate(texts)], SCHEMA)


@pytest.fixture(scope="module")
def invented():
    """Invented texts: random words, exact and edited copies, shared passages, odd rows."""
    pick = random.Random(3)
    words = [f"w{i}" for i in range(300)]
    texts = [" ".join(pick.choices(words, k=pick.randint(1, 90))) for _ in range(60)]
    base = pick.choices(words, k=120)
    for _ in range(14):  # altered copies of one text: nearer to it than to each other
        copy = list(base)
        for at in pick.sample(range(120), 2):
            copy[at] = "edit"
        texts.append(" ".join(copy))
    passage = " ".join(pick.choices(words, k=31))
    texts += [" ".join(base), texts[5], texts[5], f"start {passage} end", f"other\n{passage}\tmore", "same " * 50, None, "", " \n", "a b", "a b", "\u00a0x\u00a0"]
    return texts


def shingles(text):
    words = (text or "").replace("\u00a0", "_").split()
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def test_near_duplicate_classes_equal_all_pairs(spark, invented):
    sets = [shingles(t) for t in invented]
    label = list(range(len(sets)))
    for b in range(len(sets)):
        for a in range(b):
            if sets[a] and len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b]) and sets[b]:
                old, new = sorted((label[a], label[b]))[::-1]
                label = [new if x == old else x for x in label]
    found = {r["doc_id"]: r["class_id"] for r in near_dedup.duplicate_classes(corpus(spark, invented)).collect()}
    assert found == dict(enumerate(label))
    kept = near_dedup.first_of_class(corpus(spark, invented))
    assert kept.columns == ["doc_id", "text", "label", "n_lines"]
    assert {r["doc_id"] for r in kept.collect()} == set(label)


def test_texts_that_are_not_wanted_are_left_out_before_the_shuffle(spark):
    texts = corpus(spark, [f"invented text {i}" for i in range(50)])
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        found = near_dedup._texts_of(texts, texts.where("doc_id % 10 = 3").select("doc_id"))
        plan = found._jdf.queryExecution().executedPlan().toString()
        assert {r["doc_id"]: r["text"] for r in found.collect()} == {i: f"invented text {i}" for i in (3, 13, 23, 33, 43)}
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert plan.index("SortMergeJoin [doc_id") < plan.index("Exchange hashpartitioning(doc_id") < plan.index("BroadcastHashJoin [")


def test_copies_that_drift_away_stay_in_one_class(spark):
    """Each text is similar to the next ones only, so no text is near to all others of its class."""
    pick = random.Random(5)
    text = [f"w{pick.randrange(300)}" for _ in range(120)]
    texts = []
    for at in pick.sample(range(120), 60):
        texts.append(" ".join(text))
        text[at] = f"edit{at}"
    texts += ["another text of its own", " ".join(reversed(text))]
    found = {r["doc_id"]: r["class_id"] for r in near_dedup.duplicate_classes(corpus(spark, texts)).collect()}
    assert found == {**dict.fromkeys(range(60), 0), 60: 60, 61: 61}


def test_equal_sets_with_other_repeat_counts_are_near_copies(spark):
    pick, texts = random.Random(8), []
    for n in range(12):
        own = [f"w{n}x{pick.randrange(10**6)}" for _ in range(124)]
        texts += [" ".join(own[:104] + own[104:] * times + own[104:108]) for times in (1, 50)]
    assert all(shingles(a) == shingles(b) for a, b in zip(texts[::2], texts[1::2], strict=True))
    found = {r["doc_id"]: r["class_id"] for r in near_dedup.duplicate_classes(corpus(spark, texts)).collect()}
    assert found == {i: i - i % 2 for i in range(24)}


def test_links_between_classes_equal_all_pairs(spark):
    """Sets around the limit of similarity, of many sizes, all in one bucket and each a class of its own."""
    pick = random.Random(11)
    base = pick.sample(range(10**9), 60)
    sets = [pick.sample(base, pick.randint(44, 60)) + pick.sample(range(60), pick.randint(0, 6)) for _ in range(80)] + [[1, 2, 3, 4], [1, 2, 3, 4, 5]]
    expected = {(a, b) for b in range(len(sets)) for a in range(b) if 10 * len({*sets[a]} & {*sets[b]}) >= 8 * len({*sets[a]} | {*sets[b]})}
    assert 100 < len(expected) < 3_000
    found = near_dedup._links_between_classes(
        spark.createDataFrame([(1, i) for i in range(len(sets))], "key long, doc_id long"),
        spark.createDataFrame(list(enumerate(sets)), "doc_id long, shingles array<long>"),
        spark.createDataFrame([(0, 0)], "node long, label long"),
    )
    assert {(r["a"], r["b"]) for r in found.collect()} == expected


def test_classes_of_string_ids_and_repeated_rows(spark, invented):
    names = [f"d{i:03}" for i in range(len(invented))]
    by_number = {r["doc_id"]: r["class_id"] for r in near_dedup.duplicate_classes(corpus(spark, invented)).collect()}
    rows = [*zip(names, invented, strict=True), (names[-1], invented[-1]), (names[5], invented[5]), (names[75], invented[75]), (None, "without a name")]
    found = near_dedup.duplicate_classes(spark.createDataFrame(rows, "doc_id string, text string")).collect()
    expected = {names[i]: names[c] for i, c in by_number.items()} | {None: None}
    assert sorted(map(tuple, found), key=str) == sorted(((name, expected[name]) for name, _ in rows), key=str)


@pytest.mark.parametrize("popular", [0, 1_000])
def test_repeated_passages_equal_window_by_window_search(spark, invented, monkeypatch, popular):
    monkeypatch.setattr(substring_dedup, "POPULAR", popular)
    monkeypatch.setattr(substring_dedup, "SHARD_PASSAGES", 20)
    seen, expected = set(), {}
    for i, text in enumerate(invented):
        words = (text or "").encode().split()
        keep = [True] * len(words)
        for at in range(len(words) - 19):
            window = tuple(words[at : at + 20])
            if window in seen:
                keep[at : at + 20] = [False] * 20
            seen.add(window)
        expected[i] = (len(words), keep.count(False), b" ".join(w for w, k in zip(words, keep, strict=True) if k).decode())
    found = substring_dedup.without_repeats(corpus(spark, invented)).collect()
    assert {r["doc_id"]: (r["n_words"], r["n_removed"], r["kept"]) for r in found} == expected


def test_common_line_blocks_leave_the_later_document(spark):
    first = "a line of six words here\nshort\nanother line with six words\nYes."
    texts = [
        first,
        "own start of this text\na line of six words here\nshort\nanother line with six words\nown end",
        "Yes.\nnew words only in this one",  # a common block of one word stays
        first,
        "another line with six words\nmiddle\na line of six words here",  # moved lines: one order stays aligned
        "this line twice in one text\nthis line twice in one text",
        None,
        "",
    ]
    rows = {r["doc_id"]: r for r in line_dedup.without_copied_lines(corpus(spark, texts)).collect()}
    assert [rows[i]["text"] for i in (0, 1, 2, 3)] == [first, "own start of this text\nown end", texts[2], ""]
    assert rows[4]["n_removed"] == 1
    assert [rows[i]["text"] for i in (5, 6, 7)] == texts[5:]
    assert rows[0]["label"] == "x"


def left_of(spark, texts):
    rows = line_dedup.without_copied_lines(corpus(spark, texts)).collect()
    return [r["text"] for r in sorted(rows, key=lambda r: r["doc_id"])]


def test_copies_of_a_later_arrangement_leave_nothing(spark):
    a, b = "first line with six words here", "second line with six words here"
    assert left_of(spark, [f"{a}\n{b}", f"{b}\n{a}", f"{b}\n\n{a}"])[2] == ""


def test_short_neighbours_from_two_places_stay(spark):
    texts = ["three short words\nown one", "own two\nand three others", "three short words\nand three others", "and three others\ngap\nthree short words"]
    assert left_of(spark, texts) == texts
    together = "and three others\nthree short words"
    assert left_of(spark, [together, f"start\n{together}\nend"])[1] == "start\nend"


def test_only_lines_of_earlier_documents_go(spark):
    pick = random.Random(9)
    lines = [" ".join(f"w{i}x{k}" for k in range(pick.randrange(1, 8))) for i in range(30)] + [""]
    texts = ["\n".join(pick.choices(lines, k=pick.randrange(1, 12))) for _ in range(60)]
    texts += [f"own text number {i} of these\n{t}" for i, t in enumerate(texts[:20])] + texts[20:40]
    seen, changed = set(), 0
    for i, (text, left) in enumerate(zip(texts, left_of(spark, texts), strict=True)):
        gone = Counter(text.split("\n")) - Counter(left.split("\n"))
        gone.pop("", None)
        assert set(gone) <= seen
        if i >= 60 and len(text.split()) >= 5:
            changed += bool(gone)
        seen |= set(text.split("\n"))
    assert changed > 30


def test_alignment_is_a_longest_rising_run():
    assert line_dedup.aligned([(0, 5), (1, 1), (2, 2), (3, 0), (4, 3)]) == [1, 2, 4]
    assert line_dedup.aligned([]) == []


@pytest.mark.parametrize("run", [near_dedup.duplicate_classes, line_dedup.without_copied_lines, substring_dedup.without_repeats])
def test_no_documents(spark, run):
    assert run(spark.createDataFrame([], "doc_id long, text string")).collect() == []
