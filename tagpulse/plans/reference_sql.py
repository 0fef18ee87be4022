"""Reference SQL (DuckDB dialect) stating what several jobs return.

Each constant is a standalone query over the stored tables registered as
views under their own names (feed_posts, relay_lines, topic_tags, lexicon,
subscriptions). The tests run them in DuckDB and compare with the Spark
jobs. They restate the rules independently, so they share no code with the
Spark implementation.
"""

from __future__ import annotations

# Characters the cleaner deletes: ASCII apostrophe and decimal digits.
_DELETED = r"['\p{Nd}]"
# White space the cleaner turns into single spaces.
_SPACES = r"[\x{09}-\x{0D}\x{1C}-\x{1F}\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"
# Hashtag: '#' then letters, numbers or underscores.
_TAG = r"#[\p{L}\p{N}_]+"
# Leading or trailing ASCII punctuation.
_EDGE = r"^[\x{21}-\x{2F}\x{3A}-\x{40}\x{5B}-\x{60}\x{7B}-\x{7E}]+|[\x{21}-\x{2F}\x{3A}-\x{40}\x{5B}-\x{60}\x{7B}-\x{7E}]+$"


def _clean(x: str) -> str:
    return f"regexp_replace(regexp_replace({x}, '{_DELETED.replace(chr(39), chr(39) * 2)}', '', 'g'), '{_SPACES}', ' ', 'g')"


def _tags(x: str) -> str:
    return f"regexp_extract_all(lower({x}), '{_TAG}')"


def _score(x: str) -> str:
    valence = f"coalesce(lm[lower(t)], lm[regexp_replace(lower(t), '{_EDGE}', '', 'g')], 0)"
    summed = f"list_sum(list_transform(list_filter(string_split({_clean(x)}, ' '), lambda t: t <> ''), lambda t: {valence}))"
    return f"CASE WHEN {x} IS NULL THEN NULL ELSE coalesce({summed}, 0)::DOUBLE END"


def _strict_topic(x: str) -> str:
    return f"list_filter(list_transform(string_split({_clean(x)}, ' '), lambda t: sm[lower(t)]), lambda v: v IS NOT NULL)[1]"


def _normalized_topic(x: str) -> str:
    return f"list_filter(list_transform({_tags(x)}, lambda h: nm[h]), lambda v: v IS NOT NULL)[1]"


def _average(s: str, n: str) -> str:
    return f"(trunc({s}::DOUBLE / {n} * 100)::BIGINT / 100::DOUBLE)"


def _lines(x: str) -> str:
    split = f"regexp_split_to_array({x} || chr(10), '\\r\\n|\\r|\\n')"
    return f"list_slice({split}, 1, len({split}) - 1)"


_LOOKUPS = f"""
lookups AS (
  SELECT
    (SELECT map(list(tag), list(topic)) FROM (SELECT tag, first(topic ORDER BY priority, topic) AS topic FROM topic_tags GROUP BY tag)) AS sm,
    (SELECT map(list(k), list(topic)) FROM (SELECT lower(tag) AS k, first(topic ORDER BY priority, topic) AS topic FROM topic_tags GROUP BY lower(tag))) AS nm,
    (SELECT map(list(word), list(valence)) FROM lexicon) AS lm
)"""

_TOTALS = f"""
SELECT topic, sum(polarity)::BIGINT AS sentiment_sum, count(*)::BIGINT AS post_count,
       {_average('sum(polarity)', 'count(*)')} AS average_sentiment
FROM units WHERE topic IS NOT NULL GROUP BY topic"""

TOPIC_SENTIMENT_NORMALIZED_SQL = f"""
WITH {_LOOKUPS},
units AS (
  SELECT {_normalized_topic('text')} AS topic, sign({_score('text')})::INT AS polarity
  FROM feed_posts, lookups
){_TOTALS}"""

TOPIC_SENTIMENT_STRICT_SQL = f"""
WITH {_LOOKUPS},
lines AS (SELECT unnest({_lines('text')}) AS line FROM feed_posts WHERE text IS NOT NULL),
units AS (
  SELECT {_strict_topic('line')} AS topic, sign({_score('line')})::INT AS polarity
  FROM lines, lookups
){_TOTALS}"""

RELAY_LINE_TOPIC_SENTIMENT_SQL = f"""
WITH {_LOOKUPS},
units AS (
  SELECT {_strict_topic('line')} AS topic, sign({_score('line')})::INT AS polarity
  FROM relay_lines, lookups
){_TOTALS}"""

POLARITY_BREAKDOWN_SQL = f"""
WITH {_LOOKUPS},
units AS (
  SELECT {_strict_topic('line')} AS topic, sign({_score('line')})::INT AS polarity
  FROM relay_lines, lookups
)
SELECT topic, count(*) FILTER (WHERE polarity = 1)::BIGINT AS positive,
       count(*) FILTER (WHERE polarity = -1)::BIGINT AS negative,
       count(*) FILTER (WHERE polarity = 0)::BIGINT AS neutral
FROM units WHERE topic IS NOT NULL GROUP BY topic"""

TOPIC_SENTIMENT_DAILY_SQL = f"""
WITH {_LOOKUPS},
units AS (
  SELECT (created_at AT TIME ZONE 'UTC')::DATE AS day, {_normalized_topic('text')} AS topic, sign({_score('text')})::INT AS polarity
  FROM feed_posts, lookups
)
SELECT day, topic, sum(polarity)::BIGINT AS sentiment_sum, count(*)::BIGINT AS post_count,
       {_average('sum(polarity)', 'count(*)')} AS average_sentiment
FROM units WHERE topic IS NOT NULL GROUP BY day, topic"""

TOPIC_SENTIMENT_BY_LANGUAGE_SQL = f"""
WITH {_LOOKUPS},
units AS (
  SELECT lang, {_normalized_topic('text')} AS topic, sign({_score('text')})::INT AS polarity
  FROM feed_posts, lookups
)
SELECT lang, topic, sum(polarity)::BIGINT AS sentiment_sum, count(*)::BIGINT AS post_count,
       {_average('sum(polarity)', 'count(*)')} AS average_sentiment
FROM units WHERE topic IS NOT NULL GROUP BY lang, topic"""

TOPIC_SENTIMENT_DEDUPLICATED_SQL = f"""
WITH {_LOOKUPS},
posts AS (SELECT post_id, any_value(text) AS text FROM feed_posts GROUP BY post_id),
units AS (
  SELECT {_normalized_topic('text')} AS topic, sign({_score('text')})::INT AS polarity
  FROM posts, lookups
){_TOTALS}"""

TOPIC_ASSIGN_NORMALIZED_SQL = f"""
WITH {_LOOKUPS}
SELECT post_id, received_at, {_normalized_topic('text')} AS topic FROM feed_posts, lookups"""

TOPIC_ASSIGN_STRICT_SQL = f"""
WITH {_LOOKUPS}
SELECT line_seq, {_strict_topic('line')} AS topic FROM relay_lines, lookups"""

LEXICON_SCORE_SQL = f"""
WITH {_LOOKUPS}
SELECT post_id, received_at, {_score('text')} AS score, sign({_score('text')})::INT AS polarity FROM feed_posts, lookups"""

CLEAN_TEXT_SQL = f"""
SELECT post_id, received_at, {_clean('text')} AS cleaned FROM feed_posts"""

EXTRACT_HASHTAGS_SQL = f"""
SELECT post_id, received_at, (generate_subscripts(tags, 1) - 1)::INT AS position, unnest(tags) AS hashtag
FROM (SELECT post_id, received_at, {_tags('text')} AS tags FROM feed_posts WHERE text IS NOT NULL)"""

LINE_FRAMING_SQL = f"""
SELECT post_id, received_at, (generate_subscripts(ls, 1) - 1)::INT AS line_no, unnest(ls) AS line
FROM (SELECT post_id, received_at, {_lines('text')} AS ls FROM feed_posts WHERE text IS NOT NULL)"""

HASHTAG_COUNTS_SQL = f"""
SELECT hashtag, count(*)::BIGINT AS mentions, count(DISTINCT post_id)::BIGINT AS posts
FROM (SELECT post_id, unnest({_tags('text')}) AS hashtag FROM feed_posts) GROUP BY hashtag"""

TOP_HASHTAGS_SQL = f"""
SELECT row_number() OVER (ORDER BY mentions DESC, hashtag)::INT AS rank, hashtag, mentions
FROM (SELECT hashtag, count(*)::BIGINT AS mentions FROM (SELECT unnest({_tags('text')}) AS hashtag FROM feed_posts) GROUP BY hashtag)
ORDER BY mentions DESC, hashtag LIMIT 10"""

HASHTAG_FIRST_SEEN_SQL = f"""
SELECT hashtag, min(created_at) AS first_created_at, min(received_at) AS first_received_at, count(*)::BIGINT AS mentions
FROM (SELECT created_at, received_at, unnest({_tags('text')}) AS hashtag FROM feed_posts) GROUP BY hashtag"""

HASHTAG_HOURLY_TREND_SQL = f"""
SELECT date_trunc('hour', created_at AT TIME ZONE 'UTC') AS hour, hashtag, count(*)::BIGINT AS mentions
FROM (SELECT created_at, unnest({_tags('text')}) AS hashtag FROM feed_posts) GROUP BY ALL"""

SENTIMENT_BY_HASHTAG_SQL = f"""
WITH {_LOOKUPS},
scored AS (SELECT list_distinct({_tags('text')}) AS tags, sign({_score('text')})::INT AS polarity FROM feed_posts, lookups),
per_tag AS (SELECT unnest(tags) AS hashtag, polarity FROM scored)
SELECT hashtag, count(*)::BIGINT AS posts, sum(polarity)::BIGINT AS sentiment_sum,
       {_average('sum(polarity)', 'count(*)')} AS average_sentiment
FROM per_tag GROUP BY hashtag"""

HASHTAG_COOCCURRENCE_SQL = f"""
WITH posts AS (SELECT post_id, any_value(text) AS text FROM feed_posts GROUP BY post_id),
tags AS (SELECT DISTINCT post_id, unnest({_tags('text')}) AS hashtag FROM posts)
SELECT a.hashtag AS hashtag_a, b.hashtag AS hashtag_b, count(*)::BIGINT AS posts
FROM tags a JOIN tags b ON a.post_id = b.post_id AND a.hashtag < b.hashtag
GROUP BY 1, 2"""

LANGUAGE_MIX_DAILY_SQL = """
WITH c AS (SELECT (created_at AT TIME ZONE 'UTC')::DATE AS day, lang, count(*)::BIGINT AS posts FROM feed_posts GROUP BY ALL)
SELECT day, lang, posts, posts / sum(posts) OVER (PARTITION BY day) AS share FROM c"""

REPEATED_TEXTS_SQL = """
SELECT text, count(DISTINCT post_id)::BIGINT AS posts, count(DISTINCT author_id)::BIGINT AS authors, min(created_at) AS first_created_at
FROM feed_posts WHERE text IS NOT NULL AND text <> '' GROUP BY text HAVING count(DISTINCT post_id) >= 5"""

POSTS_DEDUP_UPSERT_SQL = """
SELECT post_id, any_value(created_at) AS created_at, any_value(author_id) AS author_id, any_value(lang) AS lang,
       any_value(text) AS text, any_value(lon) AS lon, any_value(lat) AS lat,
       min(received_at) AS first_received_at, count(DISTINCT received_at)::BIGINT AS deliveries
FROM feed_posts GROUP BY post_id"""

_SUB = "(SELECT * FROM subscriptions WHERE sub_id = 101)"

LANGUAGE_FILTER_SQL = f"""
SELECT p.* FROM feed_posts p, {_SUB} s WHERE list_contains(s.languages, p.lang)"""

BOUNDING_BOX_FILTER_SQL = f"""
SELECT p.* FROM feed_posts p, {_SUB} s
WHERE p.lon BETWEEN s.box.west AND s.box.east AND p.lat BETWEEN s.box.south AND s.box.north"""

TRACK_FILTER_SQL = f"""
SELECT p.* FROM feed_posts p, {_SUB} s
WHERE len(list_intersect({_tags('p.text')}, list_transform(s.track, lambda t: lower(t)))) > 0"""

KEYWORD_REGEX_FILTER_SQL = f"""
SELECT p.post_id, p.received_at, p.text FROM feed_posts p, {_SUB} s
WHERE p.text IS NOT NULL AND len(list_filter(s.keywords, lambda k: contains(lower(p.text), lower(k)))) > 0"""

TRACKED_HASHTAG_POPULARITY_SQL = f"""
WITH kept AS (
  SELECT {_tags('p.text')} AS tags, list_transform(s.track, lambda t: lower(t)) AS tracked
  FROM feed_posts p, {_SUB} s
  WHERE list_contains(s.languages, p.lang)
    AND (len(list_intersect({_tags('p.text')}, list_transform(s.track, lambda t: lower(t)))) > 0
         OR (p.lon BETWEEN s.box.west AND s.box.east AND p.lat BETWEEN s.box.south AND s.box.north))
)
SELECT hashtag, count(*)::BIGINT AS mentions
FROM (SELECT unnest(tags) AS hashtag, tracked FROM kept) WHERE list_contains(tracked, hashtag) GROUP BY hashtag"""

SUBSTRING_FLAG_SQL = """
SELECT post_id, received_at,
       CASE WHEN text IS NULL THEN NULL ELSE len(list_filter((SELECT list(tag) FROM topic_tags), lambda t: contains(lower(text), t))) > 0 END AS flagged
FROM feed_posts"""

TOPIC_DICTIONARY_SQL = f"""
SELECT tag, first(topic ORDER BY priority, topic) AS topic, count(DISTINCT topic)::INT AS topics,
       (tag = lower(tag) AND {_clean('tag')} = tag) AS strict_live
FROM topic_tags GROUP BY tag"""

STRIP_PUNCTUATION_SQL = """
SELECT post_id, received_at, regexp_replace(replace(text, '''', ''), '[^\\p{L}\\p{N}_#]', ' ', 'g') AS stripped FROM feed_posts"""

HASHTAG_CASE_VARIANTS_SQL = f"""
SELECT written, lower(written) AS hashtag, count(*)::BIGINT AS mentions
FROM (SELECT unnest(regexp_extract_all(text, '{_TAG}')) AS written FROM feed_posts) GROUP BY written"""

TOP_HASHTAGS_DAILY_SQL = f"""
WITH c AS (
  SELECT (created_at AT TIME ZONE 'UTC')::DATE AS day, hashtag, count(*)::BIGINT AS mentions
  FROM (SELECT created_at, unnest({_tags('text')}) AS hashtag FROM feed_posts) GROUP BY ALL
)
SELECT day, rank, hashtag, mentions FROM (
  SELECT *, row_number() OVER (PARTITION BY day ORDER BY mentions DESC, hashtag)::INT AS rank FROM c
) WHERE rank <= 10"""

TRENDING_HASHTAGS_SLIDING_SQL = f"""
WITH occ AS (
  SELECT date_trunc('hour', created_at AT TIME ZONE 'UTC')
           + INTERVAL 15 MINUTE * (extract('minute' FROM created_at AT TIME ZONE 'UTC')::INT // 15) AS slot,
         unnest({_tags('text')}) AS hashtag
  FROM feed_posts
),
w AS (
  SELECT slot - INTERVAL 15 MINUTE * k AS window_start, hashtag, count(*)::BIGINT AS mentions
  FROM occ, range(4) t(k) GROUP BY ALL
)
SELECT window_start, rank, hashtag, mentions FROM (
  SELECT *, row_number() OVER (PARTITION BY window_start ORDER BY mentions DESC, hashtag)::INT AS rank FROM w
) WHERE rank <= 5"""

HASHTAG_BURST_SCORE_SQL = f"""
WITH c AS (
  SELECT (created_at AT TIME ZONE 'UTC')::DATE AS day, hashtag, count(*)::BIGINT AS mentions
  FROM (SELECT created_at, unnest({_tags('text')}) AS hashtag FROM feed_posts) GROUP BY ALL
)
SELECT a.day, a.hashtag, a.mentions,
       coalesce((SELECT sum(b.mentions) FROM c b WHERE b.hashtag = a.hashtag AND b.day >= a.day - 7 AND b.day < a.day), 0) / 7.0 AS baseline,
       a.mentions / (1 + coalesce((SELECT sum(b.mentions) FROM c b WHERE b.hashtag = a.hashtag AND b.day >= a.day - 7 AND b.day < a.day), 0) / 7.0) AS burst
FROM c a"""

TOPIC_SENTIMENT_GEO_GRID_SQL = f"""
WITH {_LOOKUPS},
units AS (
  SELECT floor(lon / 10)::INT * 10 AS cell_lon, floor(lat / 10)::INT * 10 AS cell_lat,
         {_normalized_topic('text')} AS topic, sign({_score('text')})::INT AS polarity
  FROM feed_posts, lookups WHERE lon IS NOT NULL AND lat IS NOT NULL
)
SELECT cell_lon, cell_lat, topic, sum(polarity)::BIGINT AS sentiment_sum, count(*)::BIGINT AS post_count,
       {_average('sum(polarity)', 'count(*)')} AS average_sentiment
FROM units WHERE topic IS NOT NULL GROUP BY ALL"""

TOPIC_SHARE_OF_VOICE_SQL = f"""
WITH {_LOOKUPS},
units AS (SELECT (created_at AT TIME ZONE 'UTC')::DATE AS day, {_normalized_topic('text')} AS topic FROM feed_posts, lookups),
c AS (SELECT day, topic, count(*)::BIGINT AS posts FROM units GROUP BY ALL)
SELECT day, topic, posts, posts / sum(posts) OVER (PARTITION BY day) AS share FROM c QUALIFY topic IS NOT NULL"""

TOPIC_OVERLAP_COUNTS_SQL = """
WITH tags AS (SELECT DISTINCT lower(tag) AS k, topic FROM topic_tags),
post_tags AS (SELECT DISTINCT post_id, unnest(regexp_extract_all(lower(text), '#[\\p{L}\\p{N}_]+')) AS h FROM feed_posts),
post_topics AS (SELECT DISTINCT p.post_id, t.topic FROM post_tags p JOIN tags t ON p.h = t.k)
SELECT a.topic AS topic_a, b.topic AS topic_b, count(DISTINCT a.post_id)::BIGINT AS posts
FROM post_topics a JOIN post_topics b ON a.post_id = b.post_id AND a.topic < b.topic GROUP BY 1, 2"""

DICTIONARY_ENTRY_HITS_SQL = f"""
WITH lines AS (SELECT unnest({_lines('text')}) AS line FROM feed_posts WHERE text IS NOT NULL),
line_tokens AS (SELECT DISTINCT line_id, lower(tok) AS tok FROM (
  SELECT row_number() OVER () AS line_id, unnest(string_split({_clean('line')}, ' ')) AS tok FROM lines)),
strict AS (SELECT tok AS tag, count(*)::BIGINT AS n FROM line_tokens GROUP BY tok),
post_tags AS (SELECT DISTINCT row_id, h FROM (SELECT row_number() OVER () AS row_id, unnest({_tags('text')}) AS h FROM feed_posts)),
normal AS (SELECT h, count(*)::BIGINT AS n FROM post_tags GROUP BY h)
SELECT t.topic, t.tag, coalesce(s.n, 0)::BIGINT AS strict_lines, coalesce(n.n, 0)::BIGINT AS normalized_posts
FROM (SELECT DISTINCT topic, tag FROM topic_tags) t
LEFT JOIN strict s ON s.tag = t.tag LEFT JOIN normal n ON n.h = lower(t.tag)"""

_PASSES = f"""
  list_contains(s.languages, p.lang)
  AND (
    (len(s.track) = 0 AND s.box IS NULL)
    OR (len(s.track) > 0 AND len(list_intersect({_tags('p.text')}, list_transform(s.track, lambda t: lower(t)))) > 0)
    OR (s.box IS NOT NULL AND p.lon BETWEEN s.box.west AND s.box.east AND p.lat BETWEEN s.box.south AND s.box.north)
  )"""

SUBSCRIPTION_FILTER_SQL = f"""
SELECT s.sub_id, p.post_id, p.received_at FROM feed_posts p, subscriptions s WHERE coalesce({_PASSES}, false)"""

SUBSCRIPTION_KEPT_COUNTS_SQL = f"""
SELECT s.sub_id,
  count(*) FILTER (WHERE list_contains(s.languages, p.lang))::BIGINT AS language_kept,
  count(*) FILTER (WHERE len(s.track) > 0 AND len(list_intersect({_tags('p.text')}, list_transform(s.track, lambda t: lower(t)))) > 0)::BIGINT AS track_kept,
  count(*) FILTER (WHERE s.box IS NOT NULL AND p.lon BETWEEN s.box.west AND s.box.east AND p.lat BETWEEN s.box.south AND s.box.north)::BIGINT AS box_kept,
  count(*) FILTER (WHERE coalesce({_PASSES}, false))::BIGINT AS kept,
  CASE WHEN any_value(s.keywords) IS NULL THEN NULL ELSE
    count(*) FILTER (WHERE p.text IS NOT NULL AND len(list_filter(s.keywords, lambda k: contains(lower(p.text), lower(k)))) > 0) END::BIGINT AS keyword_kept
FROM subscriptions s, feed_posts p GROUP BY s.sub_id"""

LATE_POSTS_SQL = """
WITH arrivals AS (SELECT received_at, max(created_at) AS m FROM feed_posts GROUP BY received_at),
marks AS (SELECT received_at, max(m) OVER (ORDER BY received_at ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS wm FROM arrivals)
SELECT p.post_id, p.received_at, p.created_at,
       (epoch_us(k.wm) - 600000000 - epoch_us(p.created_at))::BIGINT AS lateness_us
FROM feed_posts p JOIN marks k USING (received_at)
WHERE epoch_us(p.created_at) < epoch_us(k.wm) - 600000000"""

_RELAY_INTERVALS = f"""
{_LOOKUPS},
u AS (
  SELECT make_timestamp((epoch_us(received_at) // 2000000) * 2000000) AS b,
         {_strict_topic('line')} AS topic, sign({_score('line')})::INT AS polarity
  FROM relay_lines, lookups
),
intervals AS (SELECT DISTINCT b FROM u),
tp AS (SELECT DISTINCT topic FROM u WHERE topic IS NOT NULL),
tot AS (SELECT b, topic, sum(polarity) AS s, count(*) AS n FROM u WHERE topic IS NOT NULL GROUP BY ALL),
filled AS (
  SELECT i.b, tp.topic, coalesce(t.s, 0) AS s, coalesce(t.n, 0) AS n
  FROM intervals i CROSS JOIN tp LEFT JOIN tot t ON t.b = i.b AND t.topic = tp.topic
),
history AS (
  SELECT b AS batch_start, topic,
         sum(s) OVER w::BIGINT AS sentiment_sum, sum(n) OVER w::BIGINT AS post_count
  FROM filled WINDOW w AS (PARTITION BY topic ORDER BY b ROWS UNBOUNDED PRECEDING)
),
kept AS (
  SELECT batch_start, topic, sentiment_sum, post_count, {_average('sentiment_sum', 'post_count')} AS average_sentiment
  FROM history WHERE post_count > 0
)"""

RESULT_HISTORY_SQL = f"""
WITH {_RELAY_INTERVALS}
SELECT * FROM kept"""

LATEST_SNAPSHOT_SQL = f"""
WITH {_RELAY_INTERVALS}
SELECT * FROM kept WHERE batch_start = (SELECT max(b) FROM intervals)"""

DASHBOARD_SNAPSHOT_FEED_SQL = f"""
WITH {_RELAY_INTERVALS}
SELECT batch_start, list(topic ORDER BY topic) AS labels, list(average_sentiment ORDER BY topic) AS "values"
FROM kept GROUP BY batch_start"""

# Topics of the stored dictionary, in priority order.
OFFLINE_REPORT_SQL = f"""
WITH {_RELAY_INTERVALS}
SELECT batch_start,
  max(average_sentiment) FILTER (WHERE topic = 'cycling') AS cycling,
  max(average_sentiment) FILTER (WHERE topic = 'sailing') AS sailing,
  max(average_sentiment) FILTER (WHERE topic = 'chess') AS chess,
  max(average_sentiment) FILTER (WHERE topic = 'climbing') AS climbing,
  max(average_sentiment) FILTER (WHERE topic = 'rowing') AS rowing,
  max(average_sentiment) FILTER (WHERE topic = 'esports') AS esports,
  max(average_sentiment) FILTER (WHERE topic = 'surfing') AS surfing,
  max(average_sentiment) FILTER (WHERE topic = 'skating') AS skating
FROM kept GROUP BY batch_start"""

RUNNING_HISTORY_SQL = f"""
WITH {_LOOKUPS},
u AS (
  SELECT (received_at AT TIME ZONE 'UTC')::DATE AS day, {_normalized_topic('text')} AS topic, sign({_score('text')})::INT AS polarity
  FROM feed_posts, lookups
),
days AS (SELECT unnest(range((SELECT min(day) FROM u), (SELECT max(day) FROM u) + INTERVAL 1 DAY, INTERVAL 1 DAY))::DATE AS day),
tp AS (SELECT DISTINCT topic FROM u WHERE topic IS NOT NULL),
tot AS (SELECT day, topic, sum(polarity) AS s, count(*) AS n FROM u WHERE topic IS NOT NULL GROUP BY ALL),
filled AS (SELECT d.day, tp.topic, coalesce(t.s, 0) AS s, coalesce(t.n, 0) AS n FROM days d CROSS JOIN tp LEFT JOIN tot t ON t.day = d.day AND t.topic = tp.topic),
h AS (SELECT day, topic, sum(s) OVER w::BIGINT AS sentiment_sum, sum(n) OVER w::BIGINT AS post_count
      FROM filled WINDOW w AS (PARTITION BY topic ORDER BY day ROWS UNBOUNDED PRECEDING))
SELECT day, topic, sentiment_sum, post_count, {_average('sentiment_sum', 'post_count')} AS average_sentiment FROM h WHERE post_count > 0"""

STREAM_TOPIC_SENTIMENT_UPDATES_SQL = f"""
WITH {_LOOKUPS},
u AS (
  SELECT make_timestamp((epoch_us(received_at) // 2000000) * 2000000) AS b, {_normalized_topic('text')} AS topic, sign({_score('text')})::INT AS polarity
  FROM feed_posts, lookups
),
tot AS (SELECT b, topic, sum(polarity) AS s, count(*) AS n FROM u WHERE topic IS NOT NULL GROUP BY ALL),
h AS (SELECT b AS batch_start, topic, sum(s) OVER w::BIGINT AS sentiment_sum, sum(n) OVER w::BIGINT AS post_count
      FROM tot WINDOW w AS (PARTITION BY topic ORDER BY b ROWS UNBOUNDED PRECEDING))
SELECT batch_start, topic, sentiment_sum, post_count, {_average('sentiment_sum', 'post_count')} AS average_sentiment FROM h"""

EVENT_TIME_WINDOW_SENTIMENT_SQL = f"""
WITH {_LOOKUPS},
units AS (
  SELECT date_trunc('hour', created_at AT TIME ZONE 'UTC') AS window_start, {_normalized_topic('text')} AS topic, sign({_score('text')})::INT AS polarity
  FROM feed_posts, lookups
)
SELECT window_start, topic, sum(polarity)::BIGINT AS sentiment_sum, count(*)::BIGINT AS post_count,
       {_average('sum(polarity)', 'count(*)')} AS average_sentiment
FROM units WHERE topic IS NOT NULL GROUP BY ALL"""

STREAM_DEDUP_POSTS_SQL = """
SELECT post_id, any_value(created_at) AS created_at, min(received_at) AS received_at, any_value(author_id) AS author_id,
       any_value(lang) AS lang, any_value(text) AS text, any_value(lon) AS lon, any_value(lat) AS lat
FROM feed_posts GROUP BY post_id"""
