"""Catalogue of the named jobs, for the command line and for callers that
pick a job by name."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tagpulse.plans import approx, feed, filters, graph, hashtags, history, learning, posts, reports, streams, topic_sentiment, topics

JOBS: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    "line_stream_topic_sentiment": streams.line_stream_topic_sentiment,
    "raw_feed_topic_sentiment": streams.raw_feed_topic_sentiment,
    "stream_topic_sentiment": streams.stream_topic_sentiment,
    "stream_hashtag_counts": streams.stream_hashtag_counts,
    "stream_top_hashtags": streams.stream_top_hashtags,
    "event_time_window_sentiment": streams.event_time_window_sentiment,
    "stream_dedup_posts": streams.stream_dedup_posts,
    "feed_relay_forward": feed.feed_relay_forward,
    "keyword_relay_forward": feed.keyword_relay_forward,
    "json_post_extract": feed.json_post_extract,
    "malformed_skip": feed.malformed_skip,
    "raw_feed_ingest": feed.raw_feed_ingest,
    "dashboard_snapshot_feed": history.dashboard_snapshot_feed,
    "result_history": history.result_history,
    "latest_snapshot": history.latest_snapshot,
    "offline_report": history.offline_report,
    "stream_topic_sentiment_updates": streams.stream_topic_sentiment_updates,
    "posts_dedup_upsert": posts.posts_dedup_upsert,
    "line_framing": posts.line_framing,
    "clean_text": posts.clean_text,
    "strip_punctuation": posts.strip_punctuation,
    "extract_hashtags": posts.extract_hashtags,
    "hashtag_case_variants": posts.hashtag_case_variants,
    "language_mix_daily": posts.language_mix_daily,
    "repeated_texts": posts.repeated_texts,
    "late_posts": posts.late_posts,
    "substring_flag": filters.substring_flag,
    "language_filter": filters.language_filter,
    "bounding_box_filter": filters.bounding_box_filter,
    "track_filter": filters.track_filter,
    "subscription_filter": filters.subscription_filter,
    "keyword_regex_filter": filters.keyword_regex_filter,
    "subscription_kept_counts": filters.subscription_kept_counts,
    "tracked_hashtag_popularity": filters.tracked_hashtag_popularity,
    "topic_dictionary": topics.topic_dictionary,
    "dictionary_entry_hits": topics.dictionary_entry_hits,
    "topic_assign_strict": topics.topic_assign_strict,
    "topic_assign_normalized": topics.topic_assign_normalized,
    "lexicon_score": topics.lexicon_score,
    "sentiment_score": topics.sentiment_score,
    "sentiment_by_hashtag": topics.sentiment_by_hashtag,
    "topic_share_of_voice": topics.topic_share_of_voice,
    "topic_overlap_counts": topics.topic_overlap_counts,
    "running_history": topics.running_history,
    "topic_sentiment_strict": topic_sentiment.topic_sentiment_strict,
    "topic_sentiment_normalized": topic_sentiment.topic_sentiment_normalized,
    "topic_sentiment_rule_based": topic_sentiment.topic_sentiment_rule_based,
    "polarity_breakdown": topic_sentiment.polarity_breakdown,
    "topic_sentiment_deduplicated": topic_sentiment.topic_sentiment_deduplicated,
    "topic_sentiment_daily": topic_sentiment.topic_sentiment_daily,
    "topic_sentiment_by_language": topic_sentiment.topic_sentiment_by_language,
    "topic_sentiment_geo_grid": topic_sentiment.topic_sentiment_geo_grid,
    "hashtag_counts": hashtags.hashtag_counts,
    "top_hashtags": hashtags.top_hashtags,
    "top_hashtags_daily": hashtags.top_hashtags_daily,
    "hashtag_hourly_trend": hashtags.hashtag_hourly_trend,
    "trending_hashtags_sliding": hashtags.trending_hashtags_sliding,
    "hashtag_burst_score": hashtags.hashtag_burst_score,
    "hashtag_cooccurrence": hashtags.hashtag_cooccurrence,
    "hashtag_first_seen": hashtags.hashtag_first_seen,
    "approx_distinct_hashtags_daily": approx.approx_distinct_hashtags_daily,
    "approx_hashtag_heavy_hitters": approx.approx_hashtag_heavy_hitters,
    "approx_sentiment_quantiles": approx.approx_sentiment_quantiles,
    "approx_distinct_authors_per_topic": approx.approx_distinct_authors_per_topic,
    "sampled_posts_per_topic": approx.sampled_posts_per_topic,
    "tag_cooccurrence_components": graph.tag_cooccurrence_components,
    "tag_rank": graph.tag_rank,
    "topic_dictionary_expansion": graph.topic_dictionary_expansion,
    "topic_classifier": learning.topic_classifier,
    "lexicon_induction": learning.lexicon_induction,
    "live_hashtag_dashboard": streams.live_hashtag_dashboard,
    "topic_sentiment_drivers": topics.topic_sentiment_drivers,
    "deleted_posts_purge": posts.deleted_posts_purge,
    "daily_trend_digest": reports.daily_trend_digest,
    "topic_head_to_head": reports.topic_head_to_head,
    "topic_sentiment_alarm": streams.topic_sentiment_alarm,
}
