"""Acceptance and typed fields of raw feed messages (one JSON text each).

A message is accepted when its value is exactly one JSON object, with JSON
white space around it allowed, whose ``text`` member is a JSON string (the
last occurrence wins for a repeated key). Parsing uses Spark's variant type
(``try_parse_json``), so every member keeps its JSON type and a number or an
object in ``text`` is told apart from a string. Jobs parse each message once
into a column (``with_variant``) and read every member from it. Sessions must allow
duplicate keys (``spark.sql.variant.allowDuplicateKeys``), which keeps the
last occurrence.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# JSON white space: space, tab, LF and CR.
_JSON_SPACE = " \t\n\r"

REASONS = ("not_json", "not_object", "notice", "no_text", "text_not_string")

_INTEGER_TYPES = ("BIGINT", "INT", "SMALLINT", "TINYINT")


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse(value) -> Column:
    """The message as a VARIANT; SQL null when it is not exactly one JSON value.

    The parser stops after the first value of a text, so the message is parsed
    as the only entry of a list and as the only member of an object. Text after
    the value makes one of them invalid or the list longer: nothing can close
    both brackets.
    """
    listed = F.try_parse_json(F.concat(F.lit('{"v":['), _col(value), F.lit("]}")))
    alone = F.try_parse_json(F.concat(F.lit('{"v":'), _col(value), F.lit("}")))
    closes = F.contains(_col(value), F.lit("]")) & alone.isNull()  # only such a text can end the list
    return F.when(member(listed, "$.v[1]").isNull() & ~closes, member(listed, "$.v[0]"))


def with_variant(raw, value: str = "value", name: str = "_v"):
    """Add the parsed message as a VARIANT column.

    Exploding an array of one keeps Catalyst from copying the parser into each
    filter on a member: every message is parsed once.
    """
    return raw.select("*", F.explode(F.array(parse(value))).alias(name))


def member(variant: Column, path: str) -> Column:
    """A member as VARIANT: SQL null when absent, a variant null for JSON null."""
    return F.try_variant_get(variant, path, "variant")


def json_type(variant: Column) -> Column:
    """Type name of a variant value (STRING, BIGINT, DOUBLE, OBJECT<...>, VOID ...)."""
    return F.schema_of_variant(variant)


def reject_reason(value, variant=None) -> Column:
    """Why a message is skipped, or null when it is accepted.

    not_json - not one complete JSON document (empty, cut off, single-quoted,
    starting with a byte-order mark, or followed by other characters);
    not_object - valid JSON but not an object; notice - an object with a
    ``limit`` or ``delete`` member and no ``text``; no_text - any other object
    without ``text``; text_not_string - ``text`` is null, a number, a
    boolean, an array or an object.
    """
    value = _col(value)
    v = _col(variant) if variant is not None else parse(value)
    trimmed = F.btrim(value, F.lit(_JSON_SPACE))
    first = F.substring(trimmed, 1, 1)
    last = F.right(trimmed, F.lit(1))
    complete = v.isNotNull() & ~((first == "{") & (last != "}")) & ~((first == "[") & (last != "]"))
    text = member(v, "$.text")
    notice = member(v, "$.limit").isNotNull() | member(v, "$.delete").isNotNull()
    return (
        F.when(~complete, F.lit("not_json"))
        .when(first != "{", F.lit("not_object"))
        .when(text.isNull() & notice, F.lit("notice"))
        .when(text.isNull(), F.lit("no_text"))
        .when(json_type(text) != "STRING", F.lit("text_not_string"))
    )


def string_member(variant: Column, path: str) -> Column:
    """A member that is a JSON string, else null."""
    m = member(variant, path)
    return F.when(json_type(m) == "STRING", F.try_variant_get(variant, path, "string"))


def integer_member(variant: Column, path: str) -> Column:
    """A member that is a JSON integer fitting BIGINT, else null."""
    m = member(variant, path)
    return F.when(json_type(m).isin(*_INTEGER_TYPES), F.try_variant_get(variant, path, "bigint"))


def number_member(variant: Column, path: str) -> Column:
    """A member that is a JSON number, as DOUBLE, else null."""
    m = member(variant, path)
    t = json_type(m)
    numeric = t.isin(*_INTEGER_TYPES, "DOUBLE", "FLOAT") | t.startswith("DECIMAL")
    return F.when(numeric, F.try_variant_get(variant, path, "double"))


def feed_timestamp(text: Column) -> Column:
    """Parse 'Tue Apr 01 00:58:45 +0000 2025' (weekday ignored) as a timestamp."""
    without_weekday = F.regexp_replace(text, r"^[A-Za-z]{3} ", "")
    return F.try_to_timestamp(without_weekday, F.lit("MMM dd HH:mm:ss Z yyyy"))
