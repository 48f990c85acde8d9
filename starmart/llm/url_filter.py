"""Allow and block lists for page addresses.

A rule names a host and the start of a path, such as ``example.net/en/``. It
holds for that host and all its subdomains, on every path that starts with its
own. Of all rules that fit an address the longest decides: the one with the
most characters, of equally long ones the one with the longer host. An entry
that is in both lists blocks.
"""

from __future__ import annotations

from collections.abc import Iterable
from typing import NamedTuple

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.session import staged

ALLOW, BLOCK = "allow", "block"
RULES = "action string, host string, path string"
# Rules held as a trie by every Python worker, some 500 bytes each; longer lists are joined instead.
TRIE_RULES = 200_000
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


class PathNode(NamedTuple):
    """Rules of one host by path segments: whole segments lead on, `ends` holds what a rule has after its last slash."""

    below: dict[str, PathNode]
    ends: dict[str, str]
    sizes: set[int]  # lengths of the keys of `ends`


class HostNode(NamedTuple):
    """Rules by host labels, from the last label on."""

    below: dict[str, HostNode]
    paths: PathNode


def _path_node() -> PathNode:
    return PathNode({}, {}, set())


class UrlTrie:
    """Finds the longest rule for an address in one walk over its host labels and path segments."""

    def __init__(self, rules: Iterable[tuple[str, str, str]]):
        self.root = HostNode({}, _path_node())
        for action, host, path in rules:
            node = self.root
            for label in reversed(host.split(".")):
                node = node.below.setdefault(label, HostNode({}, _path_node()))
            *segments, end = path.split("/")
            place = node.paths
            for segment in segments:
                place = place.below.setdefault(segment, _path_node())
            if place.ends.get(end) != BLOCK:
                place.ends[end] = action
            place.sizes.add(len(end))

    def find(self, host: str, path: str) -> tuple[str | None, str | None]:
        """The longest fitting rule (host and path in one string) and its action, or two Nones."""
        node, size, best = self.root, -1, (0, 0, None)
        segments = path.split("/")
        for label in reversed(host.split(".")):
            node = node.below.get(label)
            if node is None:
                break
            size += 1 + len(label)
            length, action = _longest(node.paths, segments)
            if action and size + length >= best[0]:
                best = (size + length, size, action)
        total, size, action = best
        return (host[len(host) - size :] + path[: total - size], action) if action else (None, None)


def _longest(place: PathNode, segments: list[str]) -> tuple[int, str | None]:
    """Length and action of the longest rule among one host's that starts the path."""
    found, passed = (0, None), 0
    for i, segment in enumerate(segments):
        fits = [n for n in place.sizes if n <= len(segment) and segment[:n] in place.ends]
        if fits:
            found = (passed + max(fits), place.ends[segment[: max(fits)]])
        place = place.below.get(segment) if i + 1 < len(segments) else None
        if place is None:
            break
        passed += len(segment) + 1
    return found


def host_and_path(url: str) -> tuple[Column, Column]:
    """Host and path of an address column.

    The host follows the first ``://`` and ends before the next ``/``, ``?`` or
    ``#``; only A to Z are lower-cased, and a port belongs to it. The path goes
    on to the next ``?`` or ``#``. Without ``://``, or for null, both are empty.
    """

    def part(i: int) -> Column:
        return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)([^?#]*)", i), F.lit(""))

    return F.translate(part(1), _UPPER, _LOWER), part(2)


def _checked(rules: DataFrame) -> DataFrame:
    """The rules that can fit: known actions, a host in lower case, a null path as an empty one."""
    host = F.translate("host", _UPPER, _LOWER)
    known = rules.select("action", host.alias("host"), F.coalesce("path", F.lit("")).alias("path"))
    return known.where(F.col("action").isin(ALLOW, BLOCK) & (F.col("host") != ""))


def _by_trie(rows: DataFrame, rules: DataFrame) -> DataFrame:
    trie = rows.sparkSession.sparkContext.broadcast(UrlTrie(map(tuple, rules.collect())))

    @F.pandas_udf("rule string, action string")
    def find(hosts: pd.Series, paths: pd.Series) -> pd.DataFrame:
        found = [trie.value.find(h, p) for h, p in zip(hosts, paths, strict=True)]
        return pd.DataFrame(found, columns=["rule", "action"], dtype=object)

    return rows.withColumn("found", find("host", "path"))


def _by_join(rows: DataFrame, rules: DataFrame) -> DataFrame:
    """The same for lists too long for one worker: each address meets the rules of its host and the hosts above it."""
    labels = F.split("host", r"\.")
    above = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    places = rows.select("host", "path").distinct().withColumn("_at", F.explode(above))
    listed = rules.select(F.col("host").alias("_at"), F.col("path").alias("_start"), "action")
    rule = F.concat("_at", "_start")
    rank = F.struct(F.length(rule), F.length("_at"), F.col("action") == BLOCK)
    best = (
        places.join(listed, "_at")
        .where(F.startswith("path", "_start"))
        .groupBy("host", "path")
        .agg(F.max_by(F.struct(rule.alias("rule"), "action"), rank).alias("found"))
    )
    return rows.join(staged(best, "url-rules"), ["host", "path"], "left")


def _verdicts(rows: DataFrame, rules: DataFrame, otherwise: str, trie_rules: int) -> DataFrame:
    """Rows of (row, url) with host, path, rule and verdict."""
    host, path = host_and_path("url")
    rows = rows.select("row", host.alias("host"), path.alias("path"))
    rules = _checked(rules)
    rows = _by_trie(rows, rules) if rules.count() <= trie_rules else _by_join(rows, rules)
    verdict = F.coalesce("found.action", F.lit(otherwise))
    return rows.select("row", "host", "path", F.col("found.rule").alias("rule"), verdict.alias("verdict"))


def judge_urls(
    pages: DataFrame,
    rules: DataFrame,
    id_col: str = "page_id",
    url_col: str = "url",
    otherwise: str = ALLOW,
    trie_rules: int = TRIE_RULES,
) -> DataFrame:
    """Host, path, deciding rule and verdict (allow or block) of every page: one row per input row.

    `rules` has the columns action, host and path; rules without a host or with
    another action fit nothing. An address that no rule fits, a null one among
    them, has a null rule and the verdict `otherwise`. Other columns of `pages`
    are not read. Lists of up to `trie_rules` rules go to every worker as a
    trie; longer ones are joined, with the same result.
    """
    judged = _verdicts(pages.select(F.col(id_col).alias("row"), F.col(url_col).alias("url")), rules, otherwise, trie_rules)
    return judged.withColumnRenamed("row", id_col)


def keep_allowed(pages: DataFrame, rules: DataFrame, url_col: str = "url", otherwise: str = ALLOW) -> DataFrame:
    """The pages whose address is allowed, with all their columns."""
    rows = pages.select(F.struct("*").alias("row"), F.col(url_col).alias("url"))
    return _verdicts(rows, rules, otherwise, TRIE_RULES).where(F.col("verdict") == ALLOW).select("row.*")
