"""URL filters: a sort-merge range join of pages with nested prefix rules.

A host written backwards label by label (``net.example.www.``) turns "this
host and all its subdomains" into a prefix, and a prefix into an interval of
the sorted order. Intervals of hosts nest, so one sweep over rules and URLs in
key order meets, at each URL, exactly the hosts on its stack.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

RANGE_ROWS = 50_000  # URLs per range of the sorted order, about
LAST = "\U0010ffff"  # sorts after every character of a host


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host (after ``://``, A-Z in lower case) and path of a URL; both empty without ``://``."""
    rest = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)([^?#]*)", 1)
    path = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)([^?#]*)", 2)
    return F.translate(rest, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), path


def host_key(host: Column) -> Column:
    """The host's labels in reverse order, each followed by a dot."""
    return F.concat(F.array_join(F.reverse(F.split(host, r"\.")), "."), F.lit("."))


def _sweep(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Rows in order of range, key and kind (rules before URLs); yields the URLs with their rule."""
    part, stack = None, []  # the stack: host keys, each a prefix of the next, with their rules by path and the paths' lengths
    for batch in batches:
        found = []
        for row_part, key, is_url, path, host, verdict in zip(
            batch["part"], batch["key"], batch["is_url"], batch["path"], batch["host"], batch["verdict"], strict=True
        ):
            if row_part != part:
                part, stack = row_part, []
            while stack and not key.startswith(stack[-1][0]):
                stack.pop()
            if not is_url:
                if not stack or stack[-1][0] != key:
                    stack.append((key, {}, set()))
                stack[-1][1][path] = (host + path, verdict)
                stack[-1][2].add(len(path))
                continue
            best = None
            for _, rules, lengths in stack:
                for length in lengths:
                    rule = rules.get(path[:length]) if length <= len(path) else None
                    if rule and (best is None or len(rule[0]) >= len(best[0])):
                        best = rule
            found.append(best or (None, None))
        urls = batch[batch["is_url"]]
        if not len(urls):  # only rules
            continue
        yield pd.DataFrame(
            {
                "page_id": urls["page_id"],
                "host": urls["host"],
                "path": urls["path"],
                "rule": [f[0] for f in found],
                "verdict": [f[1] for f in found],
            }
        )


def judge_urls(pages: DataFrame, rules: DataFrame, default: str = "allow") -> DataFrame:
    """page_id, host, path, rule and verdict of every page.

    ``pages`` holds page_id and url; ``rules`` holds host, path and verdict. A
    rule fits URLs on its host and all subdomains whose path starts with the
    rule's. The longest fitting rule (host and path written together) decides,
    among equally long ones that of the deeper host; without one the verdict
    is ``default``. A null URL, or one without ``://``, has an empty host and
    path and fits no rule. Of several rules with the same host and path the
    smallest verdict counts; rules with a null or empty host are ignored.

    Rules and URLs meet range by range of the key order. Split points come
    from a sample and only balance the ranges; the hash at the end of a URL's
    key lets a range end inside one host or one repeated URL. A rule goes to
    every range that its interval touches.
    """
    host, path = url_parts(F.col("url"))
    urls = pages.select("page_id", host.alias("host"), path.alias("path"))
    urls = urls.withColumn("key", host_key(F.col("host")))
    place = F.concat("key", F.lit("/"), "path", F.lit(" "), F.hex(F.xxhash64("page_id")))
    rows = urls.count()
    ranges = rows // RANGE_ROWS + 1
    share = min(1.0, 20.0 * ranges / max(rows, 1))  # about 20 keys per range
    sample = sorted(r[0] for r in urls.select(place).sample(share, seed=1).collect())
    splits = np.array(sample[20::20] or [LAST], dtype=object)

    @F.pandas_udf("int")
    def part_of(keys: pd.Series) -> pd.Series:
        return pd.Series(np.searchsorted(splits, keys.to_numpy(dtype=object), side="right"))

    single = (
        rules.where(F.col("host") != "")
        .groupBy("host", F.coalesce("path", F.lit("")).alias("path"))
        .agg(F.min("verdict").alias("verdict"))
        .withColumn("key", host_key(F.col("host")))
    )
    reaching = single.select("*", part_of("key").alias("_from"), part_of(F.concat("key", F.lit(LAST))).alias("_to")).withColumn(
        "part", F.explode(F.sequence("_from", "_to"))
    )
    columns = ["part", "key", "is_url", "page_id", "host", "path", "verdict"]
    both = urls.select("*", part_of(place).alias("part"), F.lit(True).alias("is_url"), F.lit(None).cast("string").alias("verdict")).select(columns)
    page_id = pages.schema["page_id"].dataType
    both = both.unionByName(reaching.select("*", F.lit(False).alias("is_url"), F.lit(None).cast(page_id).alias("page_id")).select(columns))
    swept = (
        both.repartition(ranges, "part")
        .sortWithinPartitions("part", "key", "is_url")
        .mapInPandas(_sweep, f"page_id {page_id.simpleString()}, host string, path string, rule string, verdict string")
    )
    return swept.withColumn("verdict", F.coalesce("verdict", F.lit(default)))
