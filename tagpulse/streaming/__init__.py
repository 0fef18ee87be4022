"""Structured Streaming jobs: running topic sentiment, hashtag counts,
event-time windows and stream deduplication, with their sinks."""
