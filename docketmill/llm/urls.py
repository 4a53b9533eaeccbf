"""URL allowlist and blocklist filtering with a broadcast trie over reversed host labels and path segments.

Null or malformed URLs have an empty host and path. URLs are never truncated, and empty input produces empty output.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from string import ascii_lowercase, ascii_uppercase
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docketmill.llm.corpus import or_empty
from docketmill.llm.execution import map_column

ALLOW, BLOCK = "allow", "block"

# Every Python worker holds the trie in memory, at about 250 bytes per node.
MAX_TRIE_NODES = 1_000_000

_HOST_AND_PATH = r"://([^/?#]*)([^?#]*)"
_PATH_TOKEN = re.compile(r"/|[^/]+")

# Sentinel keys for a host node's path subtrie and a path node's rule. They cannot collide with a label or segment.
_PATHS, _RULE = 0, 1


class UrlRule(NamedTuple):
    """A rule that allows or blocks a host and all its subdomains under the prefix ``path``.

    Paths are compared by whole segments: ``/en`` matches ``/en`` and ``/en/a`` but not ``/entry``. An empty path
    matches every path, and ``/`` matches every non-empty path. An empty host matches every host.
    """

    verdict: str
    host: str
    path: str = ""


def url_host(url: Column | str) -> Column:
    """Extract the host, from the first ``://`` up to ``/``, ``?`` or ``#``, with A-Z lower-cased. Empty if absent."""
    return F.translate(
        F.regexp_extract(or_empty(url), _HOST_AND_PATH, 1),
        ascii_uppercase,
        ascii_lowercase,
    )


def url_path(url: Column | str) -> Column:
    """Extract the path, from the end of the host up to ``?`` or ``#``. Empty if there is no ``://``."""
    return F.regexp_extract(or_empty(url), _HOST_AND_PATH, 2)


def normalize_host(host: Column) -> Column:
    """Strip the user info, port and trailing dot from a host."""
    return F.regexp_replace(F.substring_index(host, "@", -1), r"\.?(:[0-9]*)?\z", "")


def _labels(host: str) -> list[str]:
    return host.split(".")[::-1] if host else []


def build_trie(rules: Iterable[UrlRule], max_nodes: int = MAX_TRIE_NODES) -> dict:
    """Build a nested-dict trie keyed by reversed host labels, then path segments. Block overrides allow on a tie."""
    root, num_nodes = {}, 1
    for verdict, host, path in rules:
        if verdict not in (ALLOW, BLOCK):
            raise ValueError(
                f"A rule must say {ALLOW!r} or {BLOCK!r}, not {verdict!r}."
            )
        host, node = host.encode().lower().decode(), root
        for key in (*_labels(host), _PATHS, *_PATH_TOKEN.findall(path)):
            num_nodes += key not in node
            node = node.setdefault(key, {})
        if num_nodes > max_nodes:
            raise ValueError(
                f"The rules need more than {max_nodes} trie nodes, which is too many to broadcast."
            )
        if verdict == BLOCK or _RULE not in node:
            node[_RULE] = (host + path, verdict)
    return root


def _walk_trie(node: dict | None, keys: Iterable[str]) -> Iterator[dict]:
    keys = iter(keys)
    while node is not None:
        yield node
        node = node.get(next(keys, None))


def longest_match(trie: dict, host: str, path: str) -> tuple[str, str] | None:
    """Return the name and verdict of the matching rule with the longest host, breaking ties by longest path."""
    best_match = None
    for host_node in _walk_trie(trie, _labels(host)):
        for path_node in _walk_trie(
            host_node.get(_PATHS), (token[0] for token in _PATH_TOKEN.finditer(path))
        ):
            best_match = path_node.get(_RULE, best_match)
    return best_match


def _verdict_column(
    df: DataFrame, rules: Iterable[UrlRule], default: str, ignore_port: bool
) -> Column:
    if default not in (ALLOW, BLOCK):
        raise ValueError(
            f"The default must be {ALLOW!r} or {BLOCK!r}, not {default!r}."
        )
    trie = df.sparkSession.sparkContext.broadcast(build_trie(rules))

    def classify_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            url_parts = zip(*(field.to_pylist() for field in batch.flatten()))
            matches = [
                longest_match(trie.value, host, path) or (None, default)
                for host, path in url_parts
            ]
            yield pa.array(
                matches, pa.struct({"rule": pa.string(), "verdict": pa.string()})
            )

    host = normalize_host(url_host("url")) if ignore_port else url_host("url")
    return map_column(
        classify_batches, "rule string, verdict string", F.struct(host, url_path("url"))
    )


def classify_urls(
    df: DataFrame,
    rules: Iterable[UrlRule],
    default: str = ALLOW,
    ignore_port: bool = False,
) -> DataFrame:
    """Add or replace the columns ``host, path, rule, verdict`` based on each row's ``url``, without a shuffle.

    If no rule matches, ``rule`` is null and the verdict is ``default``. A null URL, or one without ``://``, has an
    empty host and path. With ``ignore_port``, matching ignores the host's user info, port and trailing dot.
    """
    result = _verdict_column(df, rules, default, ignore_port)
    url_parts = {"host": url_host("url"), "path": url_path("url")}
    return df.withColumns(
        url_parts | {"rule": result["rule"], "verdict": result["verdict"]}
    )


def filter_allowed_urls(
    df: DataFrame,
    rules: Iterable[UrlRule],
    default: str = ALLOW,
    ignore_port: bool = False,
) -> DataFrame:
    """Return the rows that ``classify_urls`` allows, unchanged."""
    return df.filter(
        _verdict_column(df, rules, default, ignore_port)["verdict"] == ALLOW
    )
