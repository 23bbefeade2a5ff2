"""Allows or blocks pages by the host and path of their addresses.

A rule is a host with the beginning of a path, such as ``example.org/news/``. It
fits its host and every subdomain, if the address's path starts with the rule's.
All rules stand in one trie over reversed host labels and then path segments, which
is sent to every task. Of the rules that fit, the longest wins: the one with the most
host labels, then the one with the longest path. An address that no rule fits is
allowed.
"""

from __future__ import annotations

from collections.abc import Iterable

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from civicledger.sources.tables import table_path

ALLOW, BLOCK = "allow", "block"
#: Bytes of rules that are sent to every task.
RULE_BYTES = 64 << 20
#: Rules for pages: only some languages of some hosts are wanted.
PAGE_RULES = [("org/", ALLOW), ("example.org/es/", BLOCK), ("example.org/en/1", BLOCK), ("com/fr/", ALLOW),
              ("com/de/", BLOCK)]
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


class RuleTrie:
    """Rules by reversed host labels, then by path segments.

    ``edges`` leads from a node and a label or segment to the next node; a segment
    ends with its slash, so it is never taken for a label. ``ends`` has the rules of
    a node by the beginning of the segment that follows it.
    """

    def __init__(self, rules: Iterable[tuple[str, str]]):
        self.edges: dict[tuple[int, str], int] = {}
        self.ends: dict[int, dict[str, tuple[str, str]]] = {}
        for rule, verdict in rules:
            host, slash, path = rule.partition("/")
            node, (*segments, last) = 0, (slash + path).split("/")
            for step in [*reversed(host.split(".")), *(s + "/" for s in segments)]:
                node = self.edges.setdefault((node, step), len(self.edges) + 1)
            self.ends.setdefault(node, {})[last] = rule, verdict
        self.widths = {node: max(map(len, ends)) for node, ends in self.ends.items()}

    def longest(self, host: str, path: str) -> tuple[str | None, str]:
        """The longest rule that fits, or none, and the verdict."""
        nodes = [0]
        for label in reversed(host.split(".")):
            if (node := self.edges.get((nodes[-1], label))) is None:
                break
            nodes.append(node)
        for node in reversed(nodes[1:]):
            if found := self.along(node, path):
                return found
        return None, ALLOW

    def along(self, node: int, path: str) -> tuple[str, str] | None:
        """The rule of a host with the longest beginning of the path."""
        found, start = None, 0
        while node is not None:
            widths = range(self.widths.get(node, -1), -1, -1)
            found = next((end for n in widths if (end := self.ends[node].get(path[start:start + n]))), found)
            slash = path.find("/", start)
            if slash < 0:
                break
            node, start = self.edges.get((node, path[start:slash + 1])), slash + 1
        return found


def host_and_path(url: Column) -> tuple[Column, Column]:
    """What follows the first ``://``: the host in lower case, and the path without
    query and fragment. Both are empty if the address is null or has no ``://``."""
    parts = [F.coalesce(F.regexp_extract(url, "://([^/?#]*)([^?#]*)", i), F.lit("")) for i in (1, 2)]
    return F.translate(parts[0], UPPER, LOWER), parts[1]


def judge_addresses(pages: DataFrame, rules: Iterable[tuple[str, str]], url: str = "url") -> DataFrame:
    """Every row with the ``host`` and ``path`` of its address, the ``rule`` that decided
    (null if none fits) and the ``verdict``, ``allow`` or ``block``.

    ``rules`` are pairs of rule and verdict, the later of two equal rules counting. They
    must fit ``RULE_BYTES``; longer lists are refused, as every task holds them all.
    Addresses of any length are judged whole. Repeated rows are judged alike, and an
    empty table gives an empty one. Columns that already have one of the four names are
    replaced.
    """
    rules = list(rules)
    if (size := sum(len(rule.encode()) for rule, _ in rules)) > RULE_BYTES:
        raise ValueError(f"{size} bytes of rules; every task holds them, so {RULE_BYTES} are the most")
    trie = pages.sparkSession.sparkContext.broadcast(RuleTrie(rules))

    @F.pandas_udf("rule string, verdict string")
    def judged(host: pd.Series, path: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([trie.value.longest(h, p) for h, p in zip(host, path)], columns=["rule", "verdict"])

    host, path = host_and_path(F.col(url))
    return (pages.withColumns({"host": host, "path": path}).withColumn("verdict", judged("host", "path"))
            .withColumns({"rule": F.col("verdict.rule"), "verdict": F.col("verdict.verdict")}))


def allowed_pages(pages: DataFrame, rules: Iterable[tuple[str, str]], url: str = "url") -> DataFrame:
    """The rows whose address is not blocked, with their own columns only."""
    row = pages.select(F.struct("*").alias("row"), F.col(url).alias("url"))
    return judge_addresses(row, rules).filter(F.col("verdict") == ALLOW).select("row.*")


def judged_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """All pages with their host, path, deciding rule and verdict."""
    pages = spark.read.parquet(table_path(data_dir, "pages")).select("page_id", "url")
    return judge_addresses(pages, PAGE_RULES).select("page_id", "host", "path", "rule", "verdict")
