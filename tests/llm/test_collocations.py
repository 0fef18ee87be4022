import random
import re
from collections import Counter, defaultdict

import pytest

from tagpulse.llm.collocations import collocations, phrase_counts


def expected(docs, least, top, covered=50):
    counts, words = defaultdict(Counter), Counter()
    for lang, text in docs:
        lang = lang or "und"
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\n-\r]", lowered):
            found = [w for w in re.split("[ \t]+", piece) if w]
            words[lang] += len(found)
            for size in (1, 2, 3):
                counts[lang].update(tuple(found[i : i + size]) for i in range(len(found) - size + 1))
    rows = []
    for lang, f in counts.items():
        candidates = {p: n for p, n in f.items() if len(p) > 1 and n >= least}
        scored = []
        for p, a in candidates.items():
            if any(len(q) > len(p) and p in (q[:2], q[1:]) and 100 * n >= covered * a for q, n in candidates.items()):
                continue
            score, _, left, right = min((1_000_000 * a * a // (f[p[:k]] * f[p[k:]]), k, f[p[:k]], f[p[k:]]) for k in range(1, len(p)))
            scored.append((-score, -a, " ".join(p).encode(), left, right))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(scored)[:top], 1):
            rows.append((lang, rank, phrase.decode(), -a, left, right, words[lang], -score))
    return sorted(rows)


def invented():
    """Invented texts with frequent phrases, marks, odd white space and equal scores."""
    pick = random.Random(2)
    usual = ["the", "The", "of", "a", "b", "É", "é", "new", "york", "city", "x y", "𝔘", "ﬀ"]
    phrases = ["New York City", "new york", "same here", "also there", "ab cd ef", "of the"]
    docs = []
    for _ in range(150):
        parts = [pick.choice(phrases) if pick.random() < 0.4 else pick.choice(usual) for _ in range(pick.randrange(40))]
        docs.append((pick.choice(["en", "fr", None, "und"]), "".join(p + pick.choice([" ", " ", " ", "  ", "\t", ", ", ".", "\n", "\x0b", "!"]) for p in parts)))
    return [*docs, ("en", None), ("en", ""), ("zz", " \t "), ("yy", "one word " * 12), docs[0], docs[0]]


@pytest.mark.parametrize(("least", "top"), [(10, 2000), (3, 7)])
def test_collocations_equal_brute_force(spark, least, top):
    table = spark.createDataFrame([(*d, 5, "z") for d in invented()], "lang string, text string, n long, w1 string")
    found = collocations(table, least, top)
    assert found.columns == ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]
    assert sorted(map(tuple, found.collect())) == expected(invented(), least, top)
    assert len(expected(invented(), least, top)) > 20


def test_products_beyond_64_bits_stay_exact(spark):
    from tagpulse.llm.collocations import _cut

    rows = spark.createDataFrame([(3_000_000_007, 3_000_000_011, 3_000_000_019)], "n long, first long, second long")
    assert rows.select(_cut("first", "second", 1)["score"]).first()[0] == 10**6 * 3_000_000_007**2 // (3_000_000_011 * 3_000_000_019)


def test_no_documents(spark):
    assert collocations(spark.createDataFrame([], "lang string, text string")).collect() == []


def test_phrases_are_shuffled_as_one_text(spark):
    """Rows with a column per word take more room; the words come apart again after counting."""
    docs = spark.createDataFrame([("en", "New \t york  city, É É"), (None, "new york"), ("en", "new york"), ("en", None)], "lang string, text string")
    counts = phrase_counts(docs, 2)
    plan = counts._jdf.queryExecution().executedPlan().toString()
    assert [line.count("#") for line in plan.splitlines() if "Exchange hashpartitioning" in line] == [2]
    assert {tuple(r) for r in counts.collect()} == {
        ("en", "new", None, None, 2), ("en", "york", None, None, 2), ("en", "city", None, None, 1), ("en", "É", None, None, 2),
        ("en", "new", "york", None, 2), ("und", "new", None, None, 1), ("und", "york", None, None, 1),
    }
