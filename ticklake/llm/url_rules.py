"""Allow and block lists for URLs, matched through a trie of host labels and path segments."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: A verdict, a host and the beginning of a path.
Rule = tuple[str, str, str]

_URL = r"(?s)^.*?://([^/?#]*)([^?#]*)"


def host_and_path(url) -> tuple:
    """Host (A-Z lower-cased) and path of a URL column; both empty without ``://`` or when null."""
    text = F.coalesce(url, F.lit(""))
    host = F.translate(F.regexp_extract(text, _URL, 1), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return host, F.regexp_extract(text, _URL, 2)


def build_trie(rules: Iterable[Rule]) -> dict:
    """Nested dicts: host labels from the right, then path segments; rules hang at their nodes.

    A path's last segment may be cut anywhere, so it is kept at the node before it, as the
    beginning that the next segment must have. Of rules for the same place, block wins.
    """
    root: dict = {}
    for verdict, host, path in rules:
        node = root
        for label in reversed(host.lower().split(".")):
            node = node.setdefault(label, {})
        *whole, begun = path.split("/")
        node = node.setdefault("/", {})
        for segment in whole:
            node = node.setdefault(segment, {})
        ends = node.setdefault(None, {})
        if ends.get(begun, ("",))[0] != "block":
            ends[begun] = (verdict, host + path)
    return root


def match(trie: dict, host: str, path: str) -> tuple[str | None, str | None]:
    """Verdict and text of the longest rule that fits: longest host first, then longest path."""
    found: tuple[str | None, str | None] = (None, None)
    node, segments = trie, path.split("/")
    for label in reversed(host.split(".")):
        node = node.get(label)
        if node is None:
            break
        at = node.get("/")
        best = None
        for segment in segments:
            if at is None:
                break
            fits = [begun for begun in at.get(None, ()) if segment.startswith(begun)]
            if fits:
                best = at[None][max(fits, key=len)]
            at = at.get(segment)
        found = best or found
    return found


def judge_urls(pages: DataFrame, rules: Iterable[Rule], url: str = "url", default: str = "allow") -> DataFrame:
    """Add ``host``, ``path``, ``rule`` and ``verdict`` to every row.

    A rule fits its host and all subdomains when the URL's path starts with the rule's path.
    The longest match decides; without one ``rule`` is null and ``verdict`` is ``default``. Rules
    are a list that people keep, sent to every task as one trie. Columns of the same names
    are replaced; a null or malformed URL has an empty host and path.
    """
    trie = pages.sparkSession.sparkContext.broadcast(build_trie(rules))

    @F.pandas_udf("rule string, verdict string")
    def verdicts(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        for hosts, paths in batches:
            found = [match(trie.value, host, path) for host, path in zip(hosts, paths)]
            yield pd.DataFrame({"rule": [r for _, r in found], "verdict": [v or default for v, _ in found]}, dtype=object)

    host, path = host_and_path(F.col(url))
    placed = pages.withColumns({"host": host, "path": path}).withColumn("_found", verdicts("host", "path"))
    return placed.withColumns({"rule": F.col("_found.rule"), "verdict": F.col("_found.verdict")}).drop("_found")
