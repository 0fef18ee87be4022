"""Raw-feed jobs against Python's json module over the stored feed."""

import json

import pytest
import regex

from tagpulse.plans import feed

INT64 = (-(2**63), 2**63 - 1)


def decode(value):
    """(reason, object) the way the relay treats one message."""
    try:
        obj = json.loads(value, parse_constant=lambda c: (_ for _ in ()).throw(ValueError(c)))
    except (ValueError, TypeError):
        return "not_json", None
    if not isinstance(obj, dict):
        return "not_object", None
    if "text" not in obj:
        return ("notice" if "limit" in obj or "delete" in obj else "no_text"), None
    if not isinstance(obj["text"], str):
        return "text_not_string", None
    return None, obj


def post_id(obj):
    v = obj.get("id")
    return v if isinstance(v, int) and not isinstance(v, bool) and INT64[0] <= v <= INT64[1] else None


def lines_of(text):
    return regex.split(r"\r\n|\r|\n", text + "\n")[:-1]


@pytest.fixture(scope="module", params=["sf001", "odd"])
def stored(request, spark):
    data_dir = request.getfixturevalue(request.param)
    rows = spark.read.parquet(f"{data_dir}/feed_raw.parquet").collect()
    return data_dir, [(r.raw_id, r.value) for r in rows]


def test_extract_and_reasons(spark, stored):
    data_dir, rows = stored
    decoded = {raw_id: decode(value) for raw_id, value in rows}
    want = sorted((i, post_id(o), o["text"]) for i, (reason, o) in decoded.items() if reason is None)
    got = sorted((r.raw_id, r.post_id, r.text) for r in feed.json_post_extract(spark, data_dir).collect())
    assert got == want
    counts = {}
    for reason, _ in decoded.values():
        if reason:
            counts[reason] = counts.get(reason, 0) + 1
    assert {r.reason: r.messages for r in feed.malformed_skip(spark, data_dir).collect()} == counts


def test_relay_lines(spark, stored):
    data_dir, rows = stored
    want = []
    for raw_id, value in rows:
        reason, obj = decode(value)
        if reason is None:
            want += [(raw_id, i, line) for i, line in enumerate(lines_of(obj["text"]))]
    got = sorted(tuple(r) for r in feed.feed_relay_forward(spark, data_dir).collect())
    assert got == sorted(want)


def test_keyword_relay(spark, stored):
    data_dir, rows = stored
    sub = spark.read.parquet(f"{data_dir}/subscriptions.parquet").where("sub_id = 101").first()
    track = {t.lower() for t in sub.track}
    want = []
    for raw_id, value in rows:
        reason, obj = decode(value)
        if reason is not None:
            continue
        text = obj["text"]
        lang = obj.get("lang") if isinstance(obj.get("lang"), str) else None
        coords = (obj.get("coordinates") or {}) if isinstance(obj.get("coordinates"), dict) else {}
        pair = coords.get("coordinates") if isinstance(coords.get("coordinates"), list) else []
        lon = pair[0] if len(pair) > 0 and isinstance(pair[0], (int, float)) and not isinstance(pair[0], bool) else None
        lat = pair[1] if len(pair) > 1 and isinstance(pair[1], (int, float)) and not isinstance(pair[1], bool) else None
        tags = regex.findall(r"#[\p{L}\p{N}_]+", text.lower())
        in_box = lon is not None and lat is not None and sub.box.west <= lon <= sub.box.east and sub.box.south <= lat <= sub.box.north
        passes = lang in sub.languages and (bool(track & set(tags)) or in_box)
        keyword = sub.keywords is None or any(k.lower() in text.lower() for k in sub.keywords)
        if passes and keyword:
            want += [(raw_id, i, line) for i, line in enumerate(lines_of(text))]
    got = sorted(tuple(r) for r in feed.keyword_relay_forward(spark, data_dir).collect())
    assert got == sorted(want)


def test_ingest_typed_fields(spark, stored):
    import datetime as dt

    def string(v):
        return v if isinstance(v, str) else None

    def integer(v):
        return v if isinstance(v, int) and not isinstance(v, bool) and INT64[0] <= v <= INT64[1] else None

    def number(v):
        return float(v) if isinstance(v, (int, float)) and not isinstance(v, bool) else None

    def when(v):
        try:
            return dt.datetime.strptime(v, "%a %b %d %H:%M:%S %z %Y").astimezone(dt.timezone.utc).replace(tzinfo=None)
        except (TypeError, ValueError):
            return None

    data_dir, rows = stored
    want = []
    for raw_id, value in rows:
        reason, o = decode(value)
        if reason is not None:
            continue
        user = o.get("user") if isinstance(o.get("user"), dict) else {}
        ext = o.get("extended") if isinstance(o.get("extended"), dict) else {}
        coords = o.get("coordinates") if isinstance(o.get("coordinates"), dict) else {}
        pair = coords.get("coordinates") if isinstance(coords.get("coordinates"), list) else []
        want.append(
            (
                raw_id,
                post_id(o),
                when(string(o.get("created_at"))),
                integer(user.get("id")),
                string(o.get("lang")),
                o["text"],
                string(ext.get("full_text")) if string(ext.get("full_text")) is not None else o["text"],
                number(pair[0]) if len(pair) > 0 else None,
                number(pair[1]) if len(pair) > 1 else None,
            )
        )
    got = [
        (r.raw_id, r.post_id, r.created_at, r.author_id, r.lang, r.text, r.full_text, r.lon, r.lat)
        for r in feed.raw_feed_ingest(spark, data_dir).collect()
    ]
    assert sorted(got, key=lambda r: r[0]) == sorted(want, key=lambda r: r[0])
