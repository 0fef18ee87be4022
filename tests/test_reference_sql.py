"""Each job compared with its DuckDB reference SQL on the stored tables."""

import pytest

from tagpulse.plans import feed, filters, hashtags, history, posts, reference_sql, streams, topic_sentiment, topics

from .conftest import duckdb_rows, sortable

CASES = {
    "topic_sentiment_normalized": (topic_sentiment.topic_sentiment_normalized, reference_sql.TOPIC_SENTIMENT_NORMALIZED_SQL),
    "topic_sentiment_strict": (topic_sentiment.topic_sentiment_strict, reference_sql.TOPIC_SENTIMENT_STRICT_SQL),
    "relay_line_topic_sentiment": (topic_sentiment.relay_line_topic_sentiment, reference_sql.RELAY_LINE_TOPIC_SENTIMENT_SQL),
    "polarity_breakdown": (topic_sentiment.polarity_breakdown, reference_sql.POLARITY_BREAKDOWN_SQL),
    "topic_sentiment_daily": (topic_sentiment.topic_sentiment_daily, reference_sql.TOPIC_SENTIMENT_DAILY_SQL),
    "topic_sentiment_by_language": (topic_sentiment.topic_sentiment_by_language, reference_sql.TOPIC_SENTIMENT_BY_LANGUAGE_SQL),
    "topic_sentiment_deduplicated": (topic_sentiment.topic_sentiment_deduplicated, reference_sql.TOPIC_SENTIMENT_DEDUPLICATED_SQL),
    "topic_assign_normalized": (topics.topic_assign_normalized, reference_sql.TOPIC_ASSIGN_NORMALIZED_SQL),
    "topic_assign_strict": (topics.topic_assign_strict, reference_sql.TOPIC_ASSIGN_STRICT_SQL),
    "lexicon_score": (topics.lexicon_score, reference_sql.LEXICON_SCORE_SQL),
    "clean_text": (posts.clean_text, reference_sql.CLEAN_TEXT_SQL),
    "extract_hashtags": (posts.extract_hashtags, reference_sql.EXTRACT_HASHTAGS_SQL),
    "line_framing": (posts.line_framing, reference_sql.LINE_FRAMING_SQL),
    "hashtag_counts": (hashtags.hashtag_counts, reference_sql.HASHTAG_COUNTS_SQL),
    "top_hashtags": (hashtags.top_hashtags, reference_sql.TOP_HASHTAGS_SQL),
    "hashtag_first_seen": (hashtags.hashtag_first_seen, reference_sql.HASHTAG_FIRST_SEEN_SQL),
    "hashtag_hourly_trend": (hashtags.hashtag_hourly_trend, reference_sql.HASHTAG_HOURLY_TREND_SQL),
    "sentiment_by_hashtag": (topics.sentiment_by_hashtag, reference_sql.SENTIMENT_BY_HASHTAG_SQL),
    "hashtag_cooccurrence": (hashtags.hashtag_cooccurrence, reference_sql.HASHTAG_COOCCURRENCE_SQL),
    "language_mix_daily": (posts.language_mix_daily, reference_sql.LANGUAGE_MIX_DAILY_SQL),
    "repeated_texts": (posts.repeated_texts, reference_sql.REPEATED_TEXTS_SQL),
    "language_filter": (filters.language_filter, reference_sql.LANGUAGE_FILTER_SQL),
    "bounding_box_filter": (filters.bounding_box_filter, reference_sql.BOUNDING_BOX_FILTER_SQL),
    "track_filter": (filters.track_filter, reference_sql.TRACK_FILTER_SQL),
    "keyword_regex_filter": (filters.keyword_regex_filter, reference_sql.KEYWORD_REGEX_FILTER_SQL),
    "tracked_hashtag_popularity": (filters.tracked_hashtag_popularity, reference_sql.TRACKED_HASHTAG_POPULARITY_SQL),
    "substring_flag": (filters.substring_flag, reference_sql.SUBSTRING_FLAG_SQL),
    "topic_dictionary": (topics.topic_dictionary, reference_sql.TOPIC_DICTIONARY_SQL),
    "strip_punctuation": (posts.strip_punctuation, reference_sql.STRIP_PUNCTUATION_SQL),
    "hashtag_case_variants": (posts.hashtag_case_variants, reference_sql.HASHTAG_CASE_VARIANTS_SQL),
    "top_hashtags_daily": (hashtags.top_hashtags_daily, reference_sql.TOP_HASHTAGS_DAILY_SQL),
    "trending_hashtags_sliding": (hashtags.trending_hashtags_sliding, reference_sql.TRENDING_HASHTAGS_SLIDING_SQL),
    "hashtag_burst_score": (hashtags.hashtag_burst_score, reference_sql.HASHTAG_BURST_SCORE_SQL),
    "topic_sentiment_geo_grid": (topic_sentiment.topic_sentiment_geo_grid, reference_sql.TOPIC_SENTIMENT_GEO_GRID_SQL),
    "topic_share_of_voice": (topics.topic_share_of_voice, reference_sql.TOPIC_SHARE_OF_VOICE_SQL),
    "topic_overlap_counts": (topics.topic_overlap_counts, reference_sql.TOPIC_OVERLAP_COUNTS_SQL),
    "dictionary_entry_hits": (topics.dictionary_entry_hits, reference_sql.DICTIONARY_ENTRY_HITS_SQL),
    "subscription_filter": (filters.subscription_filter, reference_sql.SUBSCRIPTION_FILTER_SQL),
    "subscription_kept_counts": (filters.subscription_kept_counts, reference_sql.SUBSCRIPTION_KEPT_COUNTS_SQL),
    "late_posts": (posts.late_posts, reference_sql.LATE_POSTS_SQL),
    "result_history": (history.result_history, reference_sql.RESULT_HISTORY_SQL),
    "latest_snapshot": (history.latest_snapshot, reference_sql.LATEST_SNAPSHOT_SQL),
    "dashboard_snapshot_feed": (history.dashboard_snapshot_feed, reference_sql.DASHBOARD_SNAPSHOT_FEED_SQL),
    "offline_report": (history.offline_report, reference_sql.OFFLINE_REPORT_SQL),
    "running_history": (topics.running_history, reference_sql.RUNNING_HISTORY_SQL),
    "stream_topic_sentiment_updates": (streams.stream_topic_sentiment_updates, reference_sql.STREAM_TOPIC_SENTIMENT_UPDATES_SQL),
    "event_time_window_sentiment": (streams.event_time_window_sentiment, reference_sql.EVENT_TIME_WINDOW_SENTIMENT_SQL),
    "stream_dedup_posts": (streams.stream_dedup_posts, reference_sql.STREAM_DEDUP_POSTS_SQL),
    "posts_dedup_upsert": (posts.posts_dedup_upsert, reference_sql.POSTS_DEDUP_UPSERT_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_matches_reference_sql(spark, request, name, folder):
    data_dir = request.getfixturevalue(folder)
    job, sql = CASES[name]
    got = sortable(job(spark, data_dir).collect())
    want = sortable(duckdb_rows(data_dir, sql))
    assert len(got) == len(want)
    if name not in ("repeated_texts",):
        assert got, "reference result should not be empty"
    assert got == want
