"""Session settings and shared work folders.

Jobs that cut lineage or keep streaming state write under the shared folder
the cluster names in ``spark.checkpoint.dir``. Only when a session has none
(a laptop or a test) is a fresh local folder created and registered.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every tagpulse job relies on: UTC buckets, adaptive execution and
# last-wins duplicate keys when parsing JSON into variants.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.variant.allowDuplicateKeys": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
}


# For streams whose state grows with the data (every hashtag seen, every
# (hour, topic) window): keep state in RocksDB on executor disk instead of
# the JVM heap.
LARGE_STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def build_session(master: str | None = None, app_name: str = "tagpulse", large_state: bool = False, **conf) -> SparkSession:
    """Create or get a session with the recommended settings plus ``conf``.

    ``large_state`` keeps streaming state in RocksDB, for leaderboards over
    all hashtags or long-running event-time windows.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    settings = dict(RECOMMENDED_CONF)
    if large_state:
        settings.update(LARGE_STATE_CONF)
    settings.setdefault("spark.ui.enabled", "false")
    settings.update(conf)
    for key, value in settings.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session, created locally only if unset."""
    sc = spark.sparkContext
    root = sc.getCheckpointDir() or sc.getConf().get("spark.checkpoint.dir", None)
    if not root:
        if not sc.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder shared by all executors")
        root = tempfile.mkdtemp(prefix="tagpulse-checkpoints-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A new, unused folder under the checkpoint root for one run of a job."""
    return f"{checkpoint_root(spark)}/tagpulse/{name}/{uuid.uuid4().hex}"


def ensure_json_duplicates_last_wins(spark: SparkSession) -> None:
    """JSON objects with a repeated key keep the last occurrence."""
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
