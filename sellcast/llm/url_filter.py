"""Allow and block rules for URLs, applied by a sort-merge range join.

A rule names a host and a path.  With its labels reversed and each followed by
a dot, a host becomes the prefix of all its subdomains, so each rule covers one
interval of the sorted URL keys, and intervals are nested or apart.  One sweep
over both sorted lists keeps the rules around the current key on a stack.
"""

from __future__ import annotations

from bisect import bisect_left

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sellcast.llm.common import shuffle_partitions, struct
from sellcast.session import materialize

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def url_host(url) -> "F.Column":
    """What follows the first ``://`` up to a slash, question mark, hash or
    the end, with A-Z lower-cased; empty without ``://`` or for a null url."""
    host = F.regexp_extract(url, r"(?s)\A.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, UPPER, LOWER), F.lit(""))


def url_path(url) -> "F.Column":
    """What follows the host up to a question mark, a hash or the end."""
    return F.coalesce(F.regexp_extract(url, r"(?s)\A.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def host_key(host) -> "F.Column":
    """``www.example.com`` as ``com.example.www.``"""
    return F.concat(F.array_join(F.reverse(F.split(host, r"\.")), "."), F.lit("."))


def sweep(urls: list[tuple[str, str]], rules: list[tuple[str, str, str, str]]) -> list[tuple[str, str] | None]:
    """(rule, action) for each (key, path) of ``urls``.  Both lists are sorted
    by key; a rule is (key, path, host, action)."""
    out, stack, at = [], [], 0
    for key, path in urls:
        while at < len(rules) and rules[at][0] <= key:
            start, rule_path, host, action = rules[at]
            while stack and not start.startswith(stack[-1][0]):
                stack.pop()
            if not stack or stack[-1][0] != start:
                stack.append((start, host, {}, []))
            paths, lengths = stack[-1][2:]
            paths[rule_path] = max(action, paths.get(rule_path, ""))
            if len(rule_path) not in lengths:
                lengths.append(len(rule_path))
            at += 1
        while stack and not key.startswith(stack[-1][0]):
            stack.pop()
        best = None
        for _, host, paths, lengths in stack:
            fits = max((n for n in lengths if path[:n] in paths and n <= len(path)), default=None)
            if fits is not None and (best is None or len(host) + fits >= len(best[0])):
                best = host + path[:fits], paths[path[:fits]]
        out.append(best)
    return out


def judge_urls(pages: DataFrame, rules: DataFrame, id_col: str = "page_id", url_col: str = "url",
               default: str = "allow") -> DataFrame:
    """(id_col, host, path, rule, verdict) for every row of ``pages``.

    ``rules`` has host, path and action.  A rule fits its host and all
    subdomains if the path starts with its path; the longest rule (host and
    path together) decides, ``default`` where none fits.  Of equal rules with
    different actions the later word wins, so ``block`` beats ``allow``.
    Rules with a null or empty host are ignored, a null path counts as empty.

    URLs are dealt out by key ranges, which also split a host or an address
    that many rows share.  A rule goes to the ranges that its interval touches."""
    spark = pages.sparkSession
    url = F.col(url_col)
    parts = pages.select(F.col(id_col).alias("id"), url_host(url).alias("host"), url_path(url).alias("path"))
    parts = parts.withColumn("key", host_key(F.col("host")))
    id_type = dict(parts.dtypes)["id"]
    n = shuffle_partitions(spark)
    ranged = materialize(parts.repartitionByRange(n, "key", "path", F.xxhash64("id"))
                         .withColumn("range", F.spark_partition_id().cast("long")))
    ends = sorted((r["last"], r["range"], r["first"]) for r in ranged.groupBy("range").agg(
        F.min("key").alias("first"), F.max("key").alias("last")).collect())  # a row per range

    def touched(batches):
        for b in batches:
            rows = []
            for key, path, host, action in zip(*(c.to_pylist() for c in b.columns)):
                for last, at, first in ends[bisect_left(ends, (key,)):]:
                    if first > key and not first.startswith(key):
                        break
                    rows.append((at, key, path, host, action))
            yield pa.record_batch([pa.array([r[i] for r in rows], pa.int64() if i == 0 else pa.string())
                                   for i in range(5)], ["range", "key", "path", "host", "action"])

    keyed = (rules.where("coalesce(host, '') <> ''")
             .select(host_key(F.translate("host", UPPER, LOWER)).alias("key"), F.coalesce("path", F.lit("")).alias("path"),
                     F.translate("host", UPPER, LOWER).alias("host"), "action")
             .mapInArrow(touched, struct(range="long", key="string", path="string", host="string", action="string")))

    def join(left: pa.Table, right: pa.Table) -> pa.Table:
        left = left.sort_by("key")
        ruled = sorted(zip(*(right[c].to_pylist() for c in ("key", "path", "host", "action"))))
        found = sweep(list(zip(left["key"].to_pylist(), left["path"].to_pylist())), ruled)
        return pa.table([left["id"], left["host"], left["path"],
                         pa.array([f and f[0] for f in found], pa.string()),
                         pa.array([f[1] if f else default for f in found], pa.string())],
                        ["id", "host", "path", "rule", "verdict"])

    return (ranged.groupBy("range").cogroup(keyed.groupBy("range"))
            .applyInArrow(join, f"id {id_type}, host string, path string, rule string, verdict string")
            .withColumnRenamed("id", id_col))
