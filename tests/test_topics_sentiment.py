"""Topic matching and sentiment scoring against brute-force Python."""

import time

import pytest
from pyspark.sql import functions as F

from tagpulse.operators.lookups import Lexicon, Modifiers, TopicDictionary
from tagpulse.operators.units import normalized_units, strict_units
from tagpulse.plans import inputs

from . import brute


@pytest.fixture(scope="module")
def small_dictionary(spark):
    rows = [
        ("cycling", 1, "#SprintKing"),
        ("cycling", 1, "#crit"),
        ("cycling", 1, "#cadence"),
        ("cycling", 1, "#tdv24"),
        ("chess", 3, "#finalsweek"),
        ("esports", 6, "#finalsweek"),
        ("esports", 6, "#gg"),
    ]
    return TopicDictionary(spark.createDataFrame(rows, "topic string, priority int, tag string"))


@pytest.mark.parametrize(
    "text, strict, normalized",
    [
        ("love #SPRINTKING", None, "cycling"),
        ("love #sprintking", None, "cycling"),
        ("fast #crit!", None, "cycling"),
        ("fast #crit today", "cycling", "cycling"),
        ("#cadence2025 ride", "cycling", None),
        ("#gg's", None, "esports"),
        ("#cad'ence", "cycling", None),
        ("#gg, nice", None, "esports"),
        ("#finalsweek now", "chess", "chess"),
        ("#gg then #crit", "esports", "esports"),
        ("#tdv24", None, "cycling"),
        ("no tags", None, None),
        ("", None, None),
        (None, None, None),
    ],
)
def test_matching_modes(spark, small_dictionary, text, strict, normalized):
    df = spark.createDataFrame([(text,)], "t string")
    assert strict_units(df, small_dictionary, None, line="t").first().topic == strict
    assert normalized_units(df, small_dictionary, None, text="t").first().topic == normalized


@pytest.mark.parametrize("folder", ["sf0001", "odd"])
def test_units_match_brute_force(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    d, lex = inputs.dictionary(spark, data_dir), inputs.lexicon(spark, data_dir)
    strict, normalized = brute.dictionaries(spark, data_dir)
    valences = brute.lexicon(spark, data_dir)
    posts = spark.read.parquet(f"{data_dir}/feed_posts.parquet").select("text").limit(2000)
    rows = normalized_units(posts, d, lex, keep=["text"]).collect()
    assert len(rows) == posts.count()
    for r in rows:
        assert r.score == brute.lexicon_score(r.text, valences), r.text
        assert r.topic == brute.normalized_topic(r.text, normalized), r.text
    for r in strict_units(posts, d, None, keep=["text"], line="text").collect():
        if r.text is not None and "\n" not in r.text and "\r" not in r.text:
            assert r.topic == brute.strict_topic(r.text, strict), r.text


def test_lexicon_examples(spark):
    words = [("great", 2.5), (":)", 2.0), ("GOAT", 2.5), ("bad", -2.0), ("bad!", -3.0)]
    lex = Lexicon(spark.createDataFrame(words, "word string, valence double"))
    expected = {
        "GREAT!": (2.5, 1), ":)": (2.0, 1), "GOAT goat": (0.0, 0), "bad great": (0.5, 1), "bad": (-2.0, -1),
        "Bad!": (-3.0, -1), "(bad!": (-2.0, -1), "": (0.0, 0), None: (None, None),
    }
    df = spark.createDataFrame([(t,) for t in expected], "t string")
    assert {r.t: (r.score, r.polarity) for r in normalized_units(df, None, lex, keep=["t"], text="t").collect()} == expected


def compound(texts, lexicon, modifiers):
    numbered = texts.coalesce(1).withColumn("i", F.monotonically_increasing_id())
    return [r.score for r in normalized_units(numbered, None, lexicon, keep=["i"], text="t", modifiers=modifiers).orderBy("i").collect()]


def test_rule_based_matches_brute_force(spark, sf0001):
    lex = inputs.lexicon(spark, sf0001)
    mods = inputs.modifiers(spark, sf0001)
    # Short texts made up for the test, each exercising one rule.
    made_up = [
        "not good", "I dont hate it", "good but bad", "bad start and very good", "GOOD start bad finish",
        "good start bad finish", "tickets on sale!!!", "great!", "really REALLY great", "so bad?? really??",
        "never not good", "however awful it was, amazing", "", None, "   ", "GREAT GREAT",
    ]
    stored = [r.text for r in spark.read.parquet(f"{sf0001}/feed_posts.parquet").select("text").limit(500).collect()]
    texts = made_up + stored
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = compound(df, lex, mods)
    valences, kinds = brute.lexicon(spark, sf0001), brute.modifiers(spark, sf0001)
    for text, value in zip(texts, got):
        want = brute.rule_score(text, valences, kinds)
        if want is None:
            assert value is None
        else:
            assert value == pytest.approx(want, abs=1e-12), text
            assert -1.0 <= value <= 1.0


def test_rule_based_directions(spark, sf0001):
    lex = inputs.lexicon(spark, sf0001)
    mods = inputs.modifiers(spark, sf0001)
    df = spark.createDataFrame([(t,) for t in ["good", "not good", "very good", "GOOD day", "good!!!", "good but awful"]], "t string")
    c = compound(df, lex, mods)
    good, negated, boosted, shouted, emphatic, contrast = c
    assert good > 0 > negated
    assert boosted > good and emphatic > good
    assert contrast < 0


def test_rule_based_topic_sentiment_brute_force(spark, sf0001):
    from tagpulse.plans.topic_sentiment import topic_sentiment_rule_based

    _, normalized = brute.dictionaries(spark, sf0001)
    valences, kinds = brute.lexicon(spark, sf0001), brute.modifiers(spark, sf0001)
    totals = {}
    for r in spark.read.parquet(f"{sf0001}/feed_posts.parquet").select("text").collect():
        topic = brute.normalized_topic(r.text, normalized)
        if topic is None:
            continue
        c = brute.rule_score(r.text, valences, kinds)
        s, n = totals.get(topic, (0, 0))
        totals[topic] = (s + (c > 0) - (c < 0), n + 1)
    got = {r.topic: (r.sentiment_sum, r.post_count) for r in topic_sentiment_rule_based(spark, sf0001).collect()}
    assert got == totals


def test_a_long_text_costs_no_more_per_word(spark):
    """A made-up text of 50,000 words, the last one in capitals."""
    text = F.concat(F.repeat(F.lit("déjà "), 49_999), F.when(F.col("id") == 0, "GOOD"))
    lexicon = Lexicon(spark.createDataFrame([("good", 1.9)], "word string, valence double"))
    modifiers = Modifiers(spark.createDataFrame([("not", "negation", -0.74)], "word string, kind string, weight double"))
    began = time.monotonic()
    [row] = normalized_units(spark.range(1).select(text.alias("text")), None, lexicon, modifiers=modifiers).collect()
    assert time.monotonic() - began < 30
    assert row.score == pytest.approx(2.633 / (2.633**2 + 15) ** 0.5)
