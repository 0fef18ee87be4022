"""Learning jobs: predicting topics from words and extending the lexicon."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagpulse.operators import learning
from tagpulse.plans import inputs

# Posts whose post_id falls in this residue class are held out of training
# to measure accuracy on posts the model has not seen.
HOLDOUT_MODULUS = 7


def distinct_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per post_id with non-null text (copies carry the same content)."""
    p = inputs.posts(spark, data_dir, ["post_id", "text"], where=F.col("text").isNotNull())
    return p.groupBy("post_id").agg(F.first("text").alias("text"))


def topic_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted topic of every post, learned from the posts the dictionary labels."""
    dictionary = inputs.dictionary(spark, data_dir)
    posts = learning.labelled_features(distinct_posts(spark, data_dir), dictionary).persist()
    train = posts.where(F.col("labelled_topic").isNotNull() & (F.pmod("post_id", F.lit(HOLDOUT_MODULUS)) != 0))
    if train.isEmpty():  # nothing to learn from: the first topic of the dictionary
        return posts.select("post_id", "labelled_topic", F.lit(next(iter(dictionary.topics), None)).cast("string").alias("predicted_topic"))
    predicted = learning.predict_topics(learning.train_topic_classifier(train), posts)
    return predicted.select("post_id", "labelled_topic", "predicted_topic")


def lexicon_induction(spark: SparkSession, data_dir: str, min_posts: int = 20) -> DataFrame:
    """Induced valences for frequent words missing from the lexicon."""
    return learning.induce_valences(inputs.posts(spark, data_dir, ["text"]), inputs.lexicon(spark, data_dir), min_posts=min_posts)
