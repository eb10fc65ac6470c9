"""Allow or block urls by host and path rules, as a range join in sorted order.

A host's canonical key is its labels from last to first, each closed by a dot, so a host
and its subdomains form one interval of keys that begins with the host's own key. Urls and
rules are dealt out by ranges of keys and sorted within each range. A sweep over a range
keeps a stack of the rules whose interval is still open; these are nested, and a url
takes the longest whose path its own path begins with.

A busy host may fill several ranges: ranges are cut by key, path and row, and a rule is
sent to every range that its interval reaches.

Defined cases: a url that is null or lacks `://` has an empty host and path, which no rule
fits; equal rules count once, and of those that differ in their verdict a block wins;
rows that repeat are judged one by one.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

CUTS_FROM = 100
URL = r"(?s)^.*?://([^/?#]*)([^?#]*)"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
AFTER_ALL = "\U0010ffff"


def host_key(host: Column) -> Column:
    """`www.example.net` as `net.example.www.`."""
    return F.concat(F.array_join(F.reverse(F.split(host, r"\.")), "."), F.lit("."))


def _deal(batches: Iterator[pa.RecordBatch], cuts: list[tuple[str, str, int]]) -> Iterator[pa.RecordBatch]:
    """Send each url to the range it lies in, and each rule to all ranges that its interval reaches."""
    for batch in batches:
        keys, paths, ties, rules = (batch.column(x).to_pylist() for x in ("key", "path", "tie", "rule"))
        rows, ranges = [], []
        for i, (key, path, tie, rule) in enumerate(zip(keys, paths, ties, rules, strict=True)):
            if rule is None:
                reached = [bisect_right(cuts, (key, path, tie))]
            else:
                reached = range(bisect_left(cuts, (key, "", -(1 << 63))), bisect_right(cuts, (key + AFTER_ALL, "", 0)) + 1)
            rows += [i] * len(reached)
            ranges += reached
        yield batch.take(pa.array(rows, pa.int64())).append_column("range", pa.array(ranges, pa.int32()))


def _sweep(batches: Iterator[pa.RecordBatch], default: str) -> Iterator[pa.RecordBatch]:
    """Judge urls in key order; rules come before the urls of their interval."""
    stack: list[tuple[str, list[tuple[str, str, str]]]] = []  # key of an open interval; its rules' paths, names and verdicts
    at = None
    for batch in batches:
        keys, paths, rules, verdicts, ranges = (batch.column(x).to_pylist() for x in ("key", "path", "rule", "verdict", "range"))
        found = []
        for i, (key, path, rule, verdict, number) in enumerate(zip(keys, paths, rules, verdicts, ranges, strict=True)):
            if number != at:
                stack, at = [], number
            while stack and not key.startswith(stack[-1][0]):
                stack.pop()
            if rule is not None:
                if not stack or stack[-1][0] != key:
                    stack.append((key, []))
                stack[-1][1].append((path, rule, verdict))
                continue
            fits = [x for _, own in stack for x in own if path.startswith(x[0])]
            best = max(fits, key=lambda x: (len(x[1]), x[2] == "block"), default=(None, None, default))
            found.append((i, best[1], best[2]))
        if found:
            rows, names, judged = zip(*found, strict=True)
            own = batch.select(["id", "host", "path"]).take(pa.array(rows, pa.int64()))
            yield own.append_column("rule", pa.array(names, pa.string())).append_column("verdict", pa.array(judged, pa.string()))


def judge_urls(pages: DataFrame, rules: DataFrame, default: str = "allow", key: str = "page_id", url: str = "url") -> DataFrame:
    """The verdict on every url: (key, host, path, rule, verdict).

    rules: host, path (with its leading slash) and verdict (`allow` or `block`). A rule fits
    its host and all subdomains, if the url's path begins with the rule's; the longest wins.
    """
    spark = pages.sparkSession
    part = [F.coalesce(F.regexp_extract(url, URL, i), F.lit("")) for i in (1, 2)]
    urls = pages.select(F.col(key).cast("long").alias("id"), F.translate(part[0], UPPER, LOWER).alias("host"), part[1].alias("path"))
    urls = urls.select("id", "host", "path", host_key(F.col("host")).alias("key"), F.xxhash64("id").alias("tie"))
    own = rules.select(F.translate("host", UPPER, LOWER).alias("host"), F.coalesce("path", F.lit("/")).alias("path"), "verdict").filter("host <> ''")

    ranges = int(spark.conf.get("spark.sql.shuffle.partitions"))
    draw = F.xxhash64("tie", "path")
    share = min(1.0, 2 * CUTS_FROM * ranges / max(1, pages.count()))  # so that tasks send about twice what is used, whatever their number
    some = urls.select("key", "path", "tie").filter(F.pmod(draw, F.lit(1 << 30)) <= int(share * (1 << 30)))
    sample = some.orderBy(draw).limit(CUTS_FROM * ranges)
    seen = sorted(map(tuple, sample.collect()))
    cuts = sorted({seen[i * len(seen) // ranges] for i in range(1, ranges)}) if seen else []

    marked = urls.withColumn("rule", F.lit(None).cast("string")).withColumn("verdict", F.lit(None).cast("string"))
    named = own.distinct().select(
        F.lit(None).cast("long").alias("id"), "host", "path", host_key(F.col("host")).alias("key"), F.lit(0).cast("long").alias("tie"),
        F.concat("host", "path").alias("rule"), "verdict",
    )
    both = marked.unionByName(named)
    dealt = both.mapInArrow(lambda x: _deal(x, cuts), both.schema.simpleString()[7:-1].replace(":", " ") + ", range int")
    in_order = dealt.repartitionById(len(cuts) + 1, F.col("range")).sortWithinPartitions("range", "key", F.col("rule").isNull(), "path", "tie")
    judged = in_order.mapInArrow(lambda x: _sweep(x, default), "id long, host string, path string, rule string, verdict string")
    return judged.withColumnRenamed("id", key)
