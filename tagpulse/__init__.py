"""tagpulse: hashtag trends and topic sentiment over posts, as Spark jobs.

The package is a set of DataFrame transforms and ready-made jobs:

* ``tagpulse.functions`` - column expressions (text cleaning, hashtag
  extraction, line framing, JSON acceptance, truncated averages, UTC time
  buckets).
* ``tagpulse.sources`` - readers for stored tables and raw feed messages.
* ``tagpulse.operators`` - lookups (topic dictionary, lexicon, modifiers,
  subscriptions), topic assignment, sentiment scoring, filters, hashtag
  metrics, graph and learning jobs.
* ``tagpulse.streaming`` - Structured Streaming jobs and their sinks.
* ``tagpulse.plans`` - one function per named job, taking
  ``(spark, data_dir)`` and returning a DataFrame.
"""

__version__ = "0.1.0"
