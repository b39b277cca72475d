"""Judge urls by host and path rules with a sort-merge range join.

Hosts are written label by label from the right ("com.example.blog."), so a host and all its subdomains
form one interval of keys, and intervals nest or lie apart. Urls and rules are sorted together by key.
A sweep over each sorted partition keeps a stack of the hosts that are open at the current key, with their rules.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pandas as pd
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from llm.storage import checkpointed, table

#: A low character ends each label, so that "com.a" and its subdomains sort before "com.a-b".
_END = "\x01"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

#: Verdict and rule; a rule is a host and the beginning of a path.
DEFAULT_RULES = (
    ("allow", "org/"),
    ("block", "example.org/es/"),
    ("block", "example.org/en/1"),
    ("allow", "com/fr/"),
    ("block", "com/de/"),
)


def url_host(url: str) -> Column:
    """What stands between the first :// and the next /, ? or #, in lower case; else empty."""
    return F.translate(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), _UPPER, _LOWER)


def url_path(url: str) -> Column:
    """What follows the host, up to ? or #; else empty."""
    return F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def host_key(host: Column) -> Column:
    return F.concat(F.array_join(F.reverse(F.split(host, r"\.")), _END), F.lit(_END))


def rule_table(spark: SparkSession, rules: Iterable[tuple[str, str]]) -> DataFrame:
    rows = [(verdict, rule, rule.partition("/")[0], "/" + rule.partition("/")[2]) for verdict, rule in rules]
    return spark.createDataFrame(rows, "verdict string, rule string, host string, path string")


def _sweep(carried):
    """carried: for each partition, the rules of hosts that opened before it."""

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        # host key, its rules by path, and their longest path
        stack: list[tuple[str, dict[str, tuple[str, str]], int]] = []

        def add(key: str, path: str, rule: str, verdict: str) -> None:
            while stack and not key.startswith(stack[-1][0]):
                stack.pop()
            if not stack or stack[-1][0] != key:
                stack.append((key, {}, 0))
            _, paths, longest = stack.pop()
            paths[path] = min((rule, verdict), paths.get(path, (rule, verdict)))
            stack.append((key, paths, max(longest, len(path))))

        for rule in carried.value.get(TaskContext.get().partitionId(), ()):
            add(*rule)
        for frame in frames:
            rules, verdicts = [], []
            for key, is_url, path, rule, verdict in zip(
                frame["key"], frame["is_url"], frame["path"], frame["rule"], frame["verdict"], strict=True
            ):
                found = (None, None)
                if not is_url:
                    add(key, path, rule, verdict)
                else:
                    while stack and not key.startswith(stack[-1][0]):
                        stack.pop()
                    longest = -1
                    for host, paths, most in stack:
                        size = next((n for n in range(min(len(path), most), 0, -1) if path[:n] in paths), 0)
                        if size and len(host) + size > longest:
                            longest, found = len(host) + size, paths[path[:size]]
                rules.append(found[0])
                verdicts.append(found[1])
            out = frame.assign(rule=rules, verdict=verdicts)
            yield out.loc[out["is_url"], ["row", "host", "path", "rule", "verdict"]]

    return run


def judge_urls(urls: DataFrame, rules: DataFrame, key: str = "page_id", url: str = "url", default: str = "allow") -> DataFrame:
    """row (the url's key), host, path, rule and verdict of every url.

    A rule fits its host and all subdomains if the url's path starts with the rule's; the longest
    wins, and default holds where none fits. Null urls have an empty host and path. Of rules that are
    equal but for the verdict, "allow" holds.
    """
    spark = urls.sparkSession
    opened = rules.where("host is not null and path is not null").select(
        host_key(F.col("host")).alias("key"), F.lit(False).alias("is_url"), F.lit(None).cast(urls.schema[key].dataType).alias("row"),
        "host", "path", "rule", "verdict",
    )
    text = F.coalesce(F.col(url), F.lit(""))
    asked = urls.select(F.col(key).alias("row"), text.alias("url")).select(
        host_key(url_host("url")).alias("key"), F.lit(True).alias("is_url"), "row", url_host("url").alias("host"),
        url_path("url").alias("path"), F.lit(None).cast("string").alias("rule"), F.lit(None).cast("string").alias("verdict"),
    )
    order = ["key", "is_url", "row", "path"]
    # the checkpoint fixes which rows each partition holds
    events = checkpointed(opened.unionAll(asked).repartitionByRange(*order).sortWithinPartitions(*order))

    # one row per partition: its first key, whose open hosts are the beginnings of that key
    firsts = events.groupBy(F.spark_partition_id().alias("part")).agg(F.min(F.struct(*order)).alias("first"))
    labels = F.split("first.key", _END)
    above = firsts.select("part", "first", F.explode(F.sequence(F.lit(1), F.size(labels) - 1)).alias("depth")).select(
        "part", "first", F.concat(F.array_join(F.slice(labels, F.lit(1), F.col("depth")), _END), F.lit(_END)).alias("key")
    )
    earlier = opened.join(above, "key").where(F.struct(*order) < F.col("first"))
    carried: dict[int, list] = {}
    for r in earlier.select("part", "key", "path", "rule", "verdict").orderBy("part", "key").toLocalIterator():
        carried.setdefault(r["part"], []).append((r["key"], r["path"], r["rule"], r["verdict"]))
    kind = urls.schema[key].dataType.simpleString()
    swept = events.mapInPandas(
        _sweep(spark.sparkContext.broadcast(carried)), f"row {kind}, host string, path string, rule string, verdict string"
    )
    return swept.withColumn("verdict", F.coalesce("verdict", F.lit(default)))


def judge_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Host, path, deciding rule and verdict of every page's url."""
    rules = rule_table(spark, DEFAULT_RULES)
    return judge_urls(table(spark, folder, "pages"), rules).withColumnRenamed("row", "page_id")
