"""Text expressions: cleaning, tokenising, hashtag extraction, line framing.

Every function takes and returns a ``Column`` built from Spark built-ins
(regular expressions, ``split``, higher-order array functions), so the work
stays in the JVM and runs per partition without Python workers.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

# White-space characters that the cleaner turns into a single space each:
# U+0009-U+000D, U+001C-U+001F, U+0020, U+0085, U+00A0, U+1680,
# U+2000-U+200A, U+2028, U+2029, U+202F, U+205F, U+3000.
WHITESPACE_CLASS = (
    r"[\x{09}-\x{0D}\x{1C}-\x{1F}\x{20}\x{85}\x{A0}\x{1680}"
    r"\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"
)

# The same without U+0020, which cleaning would replace by itself. The ranges in
# front settle most characters at once.
_REPLACED_SPACE = r"[\x{09}-\x{1F}\x{85}-\x{3000}&&" + WHITESPACE_CLASS + "]"

# ASCII apostrophe and any Unicode decimal digit (general category Nd).
_DELETED_BY_CLEANING = r"['\p{Nd}]"

# Anything but a letter, a number, an underscore or '#'.
_NOT_TAG_CHARACTER = r"[^\p{L}\p{N}_#]"

# A hashtag: '#' then a maximal run of letters, numbers or underscores.
HASHTAG_PATTERN = r"#[\p{L}\p{N}_]+"

# ASCII punctuation (the 32 characters from '!' to '~' that are not
# letters or digits), trimmed from tokens at either end.
ASCII_PUNCTUATION = "!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~"

# Line terminators of a line-oriented relay: CRLF, CR or LF.
_LINE_BREAK = r"\r\n|\r|\n"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once per row, however often the body uses it."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def clean_text(text) -> Column:
    """Delete apostrophes and decimal digits; make each white-space char a space.

    Runs are not collapsed and the ends are not trimmed, so the result is
    idempotent. Case and other punctuation stay. Null stays null.
    """
    deleted = F.regexp_replace(_col(text), _DELETED_BY_CLEANING, "")
    return F.regexp_replace(deleted, _REPLACED_SPACE, " ")


def strip_punctuation(text) -> Column:
    """Delete apostrophes, then replace all but letters, numbers, '_' and '#' by spaces."""
    no_apostrophes = F.translate(_col(text), "'", "")
    return F.regexp_replace(no_apostrophes, _NOT_TAG_CHARACTER, " ")


def split_tokens(cleaned) -> Column:
    """Split on single spaces, keeping empty tokens (``"a  b"`` -> a, '', b)."""
    return F.split(_col(cleaned), " ")


def word_tokens(cleaned) -> Column:
    """Split on single spaces and drop empty tokens."""
    return F.array_remove(F.split(_col(cleaned), " "), "")


def extract_hashtags(text) -> Column:
    """Every hashtag of the lower-cased text, left to right, without overlap."""
    return F.regexp_extract_all(F.lower(_col(text)), F.lit(HASHTAG_PATTERN), 0)


def extract_written_hashtags(text) -> Column:
    """Every hashtag as written (case kept), left to right."""
    return F.regexp_extract_all(_col(text), F.lit(HASHTAG_PATTERN), 0)


def strip_ascii_punctuation(token) -> Column:
    """Trim leading and trailing ASCII punctuation from a token."""
    return F.btrim(_col(token), F.lit(ASCII_PUNCTUATION))


def frame_lines(text) -> Column:
    """The lines a line-oriented relay delivers for one text.

    The text is framed as text + LF and read back as lines ending at CRLF,
    CR or LF. ``"a\\nb"`` gives two lines, an empty text one empty line, and
    null no array. U+0085 and U+2028 do not end lines.
    """
    parts = F.split(F.concat(_col(text), F.lit("\n")), _LINE_BREAK)
    # The framing LF always ends the last line, so the final piece is empty.
    return F.slice(parts, 1, F.size(parts) - 1)


def truncated_average(total, count, decimals: int = 2) -> Column:
    """``trunc(10^d * (total / count)) / 10^d`` in doubles, toward zero, never -0.0.

    Division comes first, then the multiplication, then truncation, as the
    dashboard numbers have always been computed.
    """
    scale = 10 ** decimals
    ratio = _col(total).cast("double") / _col(count).cast("double")
    return (ratio * F.lit(float(scale))).cast("long").cast("double") / F.lit(float(scale))
