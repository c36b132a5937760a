"""URL allow and block rules as a sort-merge range join.

A host is written with its labels reversed and a closing dot (``net.example.www.``),
so a rule for a domain covers exactly the interval of keys that start with its own
key.  Pages are sorted by key inside their partitions and swept together with the
sorted rules; a stack holds the rules whose interval is still open.  Rules come in
slices of bounded size, so pages are never shuffled and no host is a hot key.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import batched
from string import ascii_lowercase, ascii_uppercase

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Rules that are broadcast together; longer lists are swept slice by slice.
RULES_PER_SLICE = 500_000

_AFTER_SCHEME = r"(?s)^.*?://([^/?#]*)([^?#]*)"
_FOUND = "struct<length:int,rule:string,action:string>"


def url_host(url: Column) -> Column:
    """Text between the first ``://`` and the path, query or fragment, in lower case (A-Z only)."""
    host = F.regexp_extract(url, _AFTER_SCHEME, 1)
    return F.coalesce(F.translate(host, ascii_uppercase, ascii_lowercase), F.lit(""))


def url_path(url: Column) -> Column:
    """Path of a url up to its query or fragment; empty without ``://``."""
    return F.coalesce(F.regexp_extract(url, _AFTER_SCHEME, 2), F.lit(""))


def host_key(host: Column) -> Column:
    """Labels in reverse order, each closed by a dot."""
    return F.concat(F.array_join(F.reverse(F.split(host, r"\.")), "."), F.lit("."))


class RuleSweep:
    """Finds the longest rule of each page while keys arrive in ascending order."""

    def __init__(self, rules: list[tuple[str, str, str, str]]):
        """``rules``: key, host, path and action of each rule."""
        hosts: dict[str, dict[str, tuple[int, str, str]]] = {}
        for key, host, path, action in sorted(rules):
            # Of equal rules with different actions the last, "block", stays.
            hosts.setdefault(key, {})[path] = (len(host) + len(path), host + path, action)
        self.hosts = [(key, paths, {len(path) for path in paths}) for key, paths in sorted(hosts.items())]
        self.restart()

    def restart(self) -> None:
        self.position, self.open, self.last = 0, [], ""

    def find(self, key: str, path: str) -> tuple[int, str, str] | None:
        """(length, rule, action) of the longest rule that fits, or None."""
        if key < self.last:
            self.restart()
        self.last = key
        while self.open and not key.startswith(self.open[-1][0]):
            self.open.pop()
        while self.position < len(self.hosts) and self.hosts[self.position][0] <= key:
            if key.startswith(self.hosts[self.position][0]):
                self.open.append(self.hosts[self.position])
            self.position += 1
        fitting = [paths[path[:n]] for _, paths, lengths in self.open for n in lengths if path[:n] in paths]
        return max(fitting, default=None)


def _sweep(rules: list[tuple[str, str, str, str]], key: Column, path: Column) -> Column:
    @F.arrow_udf(_FOUND)
    def sweep(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        state = RuleSweep(rules)
        for keys, paths in batches:
            found = [state.find(*page) or (0, None, None) for page in zip(keys.to_pylist(), paths.to_pylist())]
            columns = zip(*found) if found else ([], [], [])
            kinds = (pa.int32(), pa.string(), pa.string())
            arrays = [pa.array(column, kind) for column, kind in zip(columns, kinds)]
            yield pa.StructArray.from_arrays(arrays, ["length", "rule", "action"])

    return sweep(key, path)


def apply_url_rules(pages: DataFrame, rules: DataFrame, url: str = "url", otherwise: str = "allow") -> DataFrame:
    """``pages`` with a struct column ``url_check``: host, path, rule and verdict.

    ``rules`` holds host, path and action (``allow`` or ``block``).  A rule fits
    its host and all subdomains when the url's path starts with the rule's path;
    the longest rule wins, ``block`` among equal rules.  Without a fitting rule
    the rule is null and the verdict ``otherwise``; null urls have an empty host
    and path.  An existing column ``url_check`` is replaced.
    """
    parts = F.struct(url_host(F.col(url)).alias("host"), url_path(F.col(url)).alias("path"))
    keyed = pages.drop("url_check").withColumn("url_check", parts)
    key = host_key(F.col("url_check.host"))
    keyed = keyed.sortWithinPartitions(key)
    listed = rules.select(host_key(F.col("host")), "host", "path", "action").where("host <> ''").toLocalIterator()
    found = [_sweep([tuple(rule) for rule in part], key, F.col("url_check.path")) for part in batched(listed, RULES_PER_SLICE)]
    if not found:
        found = [F.lit(None).cast(_FOUND)]
    best = found[0] if len(found) == 1 else F.greatest(*found)
    checked = keyed.withColumn("url_check", F.struct("url_check.host", "url_check.path", best.alias("best")))
    return checked.withColumn(
        "url_check",
        F.struct(
            "url_check.host",
            "url_check.path",
            F.col("url_check.best.rule").alias("rule"),
            F.coalesce("url_check.best.action", F.lit(otherwise)).alias("verdict"),
        ),
    )
