"""Text expressions on small rows built here, odd characters included."""

import math

import pytest
from pyspark.sql import functions as F

from tagpulse.functions import text as T
from tagpulse.functions.timeutil import MICROS_PER_HOUR, floor_time, utc_day


def one(spark, expr, value, kind="string"):
    df = spark.createDataFrame([(value,)], f"v {kind}")
    return df.select(expr(F.col("v")).alias("r")).first().r


@pytest.mark.parametrize(
    "raw, cleaned",
    [
        ("I don't like 2 cats", "I dont like  cats"),
        ("tab\there nbsp thin　wide", "tab here nbsp thin wide"),
        ("line\r\nbreak sep\u0085nel", "line  break sep nel"),
        ("fullwidth １ arabic ٣ half ½", "fullwidth  arabic  half ½"),
        ("#Cadence2025 GREAT!", "#Cadence GREAT!"),
        (" lead and trail ", " lead and trail "),
        ("", ""),
    ],
)
def test_clean_text(spark, raw, cleaned):
    assert one(spark, T.clean_text, raw) == cleaned
    assert one(spark, T.clean_text, cleaned) == cleaned


def test_clean_text_null(spark):
    assert one(spark, T.clean_text, None) is None


def test_strip_punctuation(spark):
    assert one(spark, T.strip_punctuation, "good #laker's!") == "good #lakers "
    emoji = one(spark, T.strip_punctuation, "a\U0001F600b")
    assert emoji == "a b"
    assert one(spark, T.strip_punctuation, None) is None


@pytest.mark.parametrize(
    "raw, tags",
    [
        ("word#Tag", ["#tag"]),
        ("#a#b", ["#a", "#b"]),
        ("#crit! and #gg, then", ["#crit", "#gg"]),
        ("#gg's day", ["#gg"]),
        ("#Cadence2025", ["#cadence2025"]),
        ("lone # here", []),
        ("#SPRINTKING #sprintking", ["#sprintking", "#sprintking"]),
        ("(#bracket) #ñandú", ["#bracket", "#ñandú"]),
    ],
)
def test_extract_hashtags(spark, raw, tags):
    assert one(spark, T.extract_hashtags, raw) == tags


def test_extract_written_keeps_case(spark):
    assert one(spark, T.extract_written_hashtags, "#SprintKing and #sprintking") == ["#SprintKing", "#sprintking"]


@pytest.mark.parametrize(
    "raw, lines",
    [
        ("a\nb", ["a", "b"]),
        ("", [""]),
        ("a\r\nb\rc", ["a", "b", "c"]),
        ("a\n\nb\n", ["a", "", "b", ""]),
        ("x y\u0085z", ["x y\u0085z"]),
        ("ends with cr\r", ["ends with cr"]),
    ],
)
def test_frame_lines(spark, raw, lines):
    assert one(spark, T.frame_lines, raw) == lines


def test_frame_lines_null(spark):
    assert one(spark, T.frame_lines, None) is None


@pytest.mark.parametrize(
    "total, count, expected",
    [(2, 3, 0.66), (-2, 3, -0.66), (29, 100, 0.28), (57, 100, 0.56), (-1, 300, 0.0), (0, 4, 0.0), (5, 5, 1.0)],
)
def test_truncated_average(spark, total, count, expected):
    df = spark.createDataFrame([(total, count)], "s long, n long")
    got = df.select(T.truncated_average("s", "n").alias("a")).first().a
    assert got == expected
    assert math.copysign(1.0, got) == math.copysign(1.0, expected) or expected != 0.0
    if expected == 0.0:
        assert math.copysign(1.0, got) == 1.0


def test_time_buckets_ignore_session_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        df = spark.createDataFrame([(1743552000000000 + 5 * MICROS_PER_HOUR + 17,)], "us long")
        row = df.select(
            utc_day(F.timestamp_micros("us")).alias("d"),
            F.unix_micros(floor_time(F.timestamp_micros("us"), MICROS_PER_HOUR)).alias("h"),
        ).first()
        assert str(row.d) == "2025-04-02"
        assert row.h == 1743552000000000 + 5 * MICROS_PER_HOUR
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_cleaning_replaces_every_white_space_character_and_no_other(spark):
    codes = spark.range(1, 0x3100).where("id != 39")
    cleaned = codes.select("id", T.clean_text(F.expr("decode(unhex(lpad(hex(id), 4, '0')), 'UTF-16BE')")).alias("c"))
    spaces = [r["id"] for r in cleaned.where("c = ' '").orderBy("id").collect()]
    assert spaces == [*range(9, 14), *range(28, 33), 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]
