"""Allow and block lists for web addresses, held as one trie over hosts and paths."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pointsieve.session import ship_packages

UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


class Rule(NamedTuple):
    """A verdict for a host with all its subdomains, where the path starts with `path`."""

    verdict: str
    host: str
    path: str = ""


class Trie:
    """Rules by reversed host labels, then by path segments.

    A host node has children by label and, under `paths`, the root of its path
    nodes. The last segment of a rule's path may be cut anywhere, so it is kept
    as a prefix in `tails`. A longer host wins over a shorter one, then a
    longer path over a shorter one; where both verdicts are given for one host
    and path, block wins.
    """

    def __init__(self, rules: list[Rule], default: str = "allow"):
        self.default = default
        self.root: dict = {"labels": {}, "paths": None}
        for rule in sorted(rules, key=lambda r: r.verdict == "block"):
            node = self.root
            for label in reversed(rule.host.lower().split(".")) if rule.host else ():
                node = node["labels"].setdefault(label, {"labels": {}, "paths": None})
            node["paths"] = node["paths"] or {"next": {}, "tails": {}}
            at, (*whole, tail) = node["paths"], rule.path.split("/")
            for segment in whole:
                at = at["next"].setdefault(segment, {"next": {}, "tails": {}})
            at["tails"][tail] = (rule.host + rule.path, rule.verdict)

    def find(self, host: str, path: str) -> tuple[str | None, str]:
        """The winning rule as text, or None, and the verdict."""
        node, segments, found = self.root, None, None
        labels = reversed(host.split(".")) if host else iter(())
        while node is not None:
            if node["paths"]:
                segments = segments or path.split("/")
                found = self._path(node["paths"], segments) or found
            node = node["labels"].get(next(labels, None))
        return found or (None, self.default)

    @staticmethod
    def _path(at: dict, segments: list[str]) -> tuple[str, str] | None:
        found = None
        for segment in segments:
            if at["tails"]:
                longest = max((t for t in at["tails"] if segment.startswith(t)), key=len, default=None)
                found = at["tails"].get(longest, found)
            at = at["next"].get(segment)
            if at is None:
                break
        return found


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of an address; both empty if it is null or has no `://`."""
    part = lambda n: F.coalesce(F.regexp_extract(url, "://([^/?#]*)([^?#]*)", n), F.lit(""))
    return F.translate(part(1), UPPER, UPPER.lower()), part(2)


def judge_urls(pages: DataFrame, rules: list[Rule], *, id_col: str = "page_id", url_col: str = "url",
               default: str = "allow") -> DataFrame:
    """One row per page: its id, `host`, `path`, the winning `rule` (null if none fits) and the `verdict`.

    The trie is broadcast; its size is that of the rule list the caller passes.
    Pages without an address have an empty host and path and get the default
    verdict, as do pages that no rule fits. Other columns of `pages` are ignored.
    """
    spark = pages.sparkSession
    ship_packages(spark)
    trie = spark.sparkContext.broadcast(Trie(rules, default))

    @F.pandas_udf("rule string, verdict string")
    def verdicts(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        find = trie.value.find
        for hosts, paths in batches:
            yield pd.DataFrame([find(h, p) for h, p in zip(hosts, paths)], columns=["rule", "verdict"], dtype=object)

    host, path = host_and_path(F.col(url_col))
    parts = pages.select(F.col(id_col), host.alias("host"), path.alias("path"))
    return parts.withColumn("found", verdicts("host", "path")).select(id_col, "host", "path", "found.rule", "found.verdict")
