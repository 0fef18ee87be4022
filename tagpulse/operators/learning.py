"""Learning from the feed: a topic classifier and lexicon induction.

Both are distributed Spark jobs: the classifier is an MLlib pipeline
(hashed term frequencies and multinomial naive Bayes, trained by
aggregations), and lexicon induction is a group-by over (word, post)
presence.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, IndexToString, StringIndexer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagpulse.functions.text import HASHTAG_PATTERN, clean_text, extract_hashtags, word_tokens
from tagpulse.operators.lookups import Lexicon, TopicDictionary
from tagpulse.operators.matching import TAGS, WORDS, matched, topics_found, words_found
from tagpulse.operators.sentiment import word_sum

# Runs of letters, numbers or underscores: the words of a post.
_WORD = r"[\p{L}\p{N}_]+"


def labelled_features(posts: DataFrame, dictionary: TopicDictionary) -> DataFrame:
    """post_id, labelled_topic and ``features_text``: the post's words plus its hashtags, minus the dictionary's own tags.

    Hashtags are cut out before words are taken, so a dictionary tag leaves
    no trace in the features and the model must learn from context.
    """
    words = F.regexp_extract_all(F.regexp_replace(F.lower("text"), HASHTAG_PATTERN, " "), F.lit(_WORD), 0)
    tags = extract_hashtags("text")
    found = matched(posts, ["post_id", words.alias("words"), tags.alias("tags")], {TAGS: tags}, dictionary.tags(strict=False))
    own = F.transform("found", lambda x: x["key"])
    return found.select("post_id", F.get(topics_found(), 0).alias("labelled_topic"), F.concat("words", F.filter("tags", lambda t: ~F.array_contains(own, t))).alias("features_text"))


def train_topic_classifier(labelled: DataFrame, num_features: int = 1 << 18, smoothing: float = 1.0):
    """Fit hashed term frequencies + multinomial naive Bayes on (features, labelled_topic)."""
    indexer = StringIndexer(inputCol="labelled_topic", outputCol="label", handleInvalid="skip")
    tf = HashingTF(inputCol="features_text", outputCol="features", numFeatures=num_features)
    nb = NaiveBayes(featuresCol="features", labelCol="label", smoothing=smoothing, modelType="multinomial")
    return Pipeline(stages=[indexer, tf, nb]).fit(labelled)


def predict_topics(model, posts: DataFrame) -> DataFrame:
    """Add ``predicted_topic`` (a label the model was trained on) to posts with ``features_text``."""
    labels = model.stages[0].labels
    to_topic = IndexToString(inputCol="prediction", outputCol="predicted_topic", labels=labels)
    scored = posts
    for stage in model.stages[1:]:  # without the label indexer: prediction needs no label
        scored = stage.transform(scored)
    return to_topic.transform(scored)


# Punctuation around a word; a leading # stays, so that hashtags are told apart.
_OUTER_MARKS = r"^[^\p{L}\p{N}#]+|[^\p{L}\p{N}]+$"


def induce_valences(posts: DataFrame, lexicon: Lexicon, min_posts: int = 20, prior_posts: float = 5.0) -> DataFrame:
    """Valences for frequent words missing from the lexicon.

    Each stored row with at least one lexicon word gets its context valence:
    the mean valence of its lexicon words. A missing word's valence is the
    mean context valence of the rows holding it, shrunk toward 0 by
    ``prior_posts`` pseudo-rows, rounded to the lexicon's 0.25 steps and
    kept within [-4, 4]. Only words held by at least ``min_posts`` rows are
    returned.
    """
    own = F.array_distinct(F.transform(word_tokens(clean_text("text")), lambda t: F.regexp_replace(F.lower(t), _OUTER_MARKS, "")))
    keep = [F.filter(own, lambda w: F.regexp_like(w, F.lit(r"^\p{L}{2,}$"))).alias("own")]
    found = matched(posts, keep, {WORDS: word_tokens(clean_text("text"))}, lexicon.words())
    scored = found.where(F.size("found") > 0).withColumn("_words", words_found())
    context = scored.select((word_sum("_words") / F.size("_words")).alias("context"), F.explode("own").alias("word"))
    stats = context.groupBy("word").agg(F.count(F.lit(1)).alias("posts"), F.sum("context").alias("_sum"))
    stats = stats.where(F.col("posts") >= min_posts).join(lexicon.table.select("word"), "word", "left_anti")
    shrunk = F.col("_sum") / (F.col("posts") + F.lit(prior_posts))
    valence = F.greatest(F.lit(-4.0), F.least(F.lit(4.0), F.round(shrunk * 4) / 4))
    return stats.select(
        "word", "posts", (F.col("_sum") / F.col("posts")).alias("mean_context_valence"), valence.cast("double").alias("valence")
    )
