"""Column expressions shared by every job; all run inside the JVM."""

from tagpulse.functions.text import (
    WHITESPACE_CLASS,
    clean_text,
    strip_punctuation,
    split_tokens,
    word_tokens,
    extract_hashtags,
    extract_written_hashtags,
    frame_lines,
    strip_ascii_punctuation,
    truncated_average,
)
from tagpulse.functions.timeutil import utc_day, floor_time, MICROS_PER_SECOND, MICROS_PER_HOUR, MICROS_PER_DAY

__all__ = [
    "WHITESPACE_CLASS",
    "clean_text",
    "strip_punctuation",
    "split_tokens",
    "word_tokens",
    "extract_hashtags",
    "extract_written_hashtags",
    "frame_lines",
    "strip_ascii_punctuation",
    "truncated_average",
    "utc_day",
    "floor_time",
    "MICROS_PER_SECOND",
    "MICROS_PER_HOUR",
    "MICROS_PER_DAY",
]
