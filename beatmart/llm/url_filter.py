"""Allow or block URLs by the longest matching rule, looked up in a broadcast trie."""

import re
import string
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    lit,
    regexp_extract,
    translate,
)

from beatmart.session import broadcast_with_code, ship_module_by_value

ship_module_by_value(__name__)

ALLOW, BLOCK = "allow", "block"
# Caps the broadcast size: every executor holds the whole trie, at about 500 bytes per node.
MAX_TRIE_NODES = 1_000_000

_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
_LOWER_ASCII = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def url_host(url: Column) -> Column:
    """Extract the ASCII-lowercased host, or an empty string if there is none.

    The host is the text after the first ``://`` up to the next ``/``, ``?`` or ``#``.
    """
    host = coalesce(regexp_extract(url, _HOST_AND_PATH_PATTERN, 1), lit(""))
    return translate(host, string.ascii_uppercase, string.ascii_lowercase)


def url_path(url: Column) -> Column:
    """Extract the path up to ``?`` or ``#``; empty if the URL is null or has no ``://``."""
    return coalesce(regexp_extract(url, _HOST_AND_PATH_PATTERN, 2), lit(""))


@dataclass(slots=True)
class _Node:
    labels: dict[str, "_Node"] = field(default_factory=dict)
    segments: dict[str, "_Node"] = field(default_factory=dict)
    # (rule, verdict) pairs ending at this node, keyed by the required prefix of the next segment.
    rules: dict[str, tuple[str, str]] = field(default_factory=dict)


class RuleTrie:
    """A trie of URL rules, keyed by reversed host labels and then path segments.

    A rule such as ``("block", "example.com/en/")`` matches its host and all subdomains if its path
    is a prefix of the URL's. The longest match takes precedence, and ties favour block rules.
    """

    def __init__(
        self, rules: Iterable[tuple[str, str]], max_nodes: int = MAX_TRIE_NODES
    ):
        self._root, self._nodes = _Node(), 1
        for verdict, rule in rules:
            if verdict not in (ALLOW, BLOCK) or not re.match("[^/]", rule or ""):
                raise ValueError(
                    f"Expected allow or block and a host, not {verdict!r} {rule!r}"
                )
            self._add(verdict, rule)
            if self._nodes > max_nodes:
                raise ValueError(
                    f"The rules need more than {max_nodes} nodes; raise max_nodes"
                )

    def _child(self, children: dict[str, _Node], name: str) -> _Node:
        if name not in children:
            children[name] = _Node()
            self._nodes += 1
        return children[name]

    def _add(self, verdict: str, rule: str) -> None:
        host, slash, path = rule.partition("/")
        *segments, prefix = (slash + path).split("/")
        node = self._root
        for label in reversed(host.translate(_LOWER_ASCII).split(".")):
            node = self._child(node.labels, label)
        for segment in segments:
            node = self._child(node.segments, segment)
        if verdict == BLOCK or prefix not in node.rules:
            node.rules[prefix] = rule, verdict

    def _fitting(self, host: str, path: str) -> Iterator[tuple[str, str]]:
        domain_node = self._root
        segments = path.split("/")
        for label in reversed(host.split(".")):
            node = domain_node = domain_node.labels.get(label)
            if domain_node is None:
                return
            for segment in segments:
                yield from (
                    rule
                    for prefix, rule in node.rules.items()
                    if segment.startswith(prefix)
                )
                if (node := node.segments.get(segment)) is None:
                    break

    def match(self, host: str, path: str) -> tuple[str | None, str | None]:
        """Return the longest matching rule and its verdict, or ``(None, None)`` if none matches."""
        matches = self._fitting(host, path)
        return max(
            matches, key=lambda m: (len(m[0]), m[1] == BLOCK), default=(None, None)
        )


def apply_url_rules(
    pages: DataFrame, rules: RuleTrie, default: str = ALLOW
) -> DataFrame:
    """Add ``host``, ``path``, the longest matching ``rule`` and the ``verdict`` for each ``url``.

    If no rule matches, as for a null or empty URL, the rule is null and the verdict is ``default``.
    All rows are returned, including duplicates, and existing columns with these names are replaced.
    There is no shuffle, so host skew adds no cost.
    """
    trie = broadcast_with_code(pages.sparkSession, rules)

    @arrow_udf("rule string, verdict string")
    def match_rules(hosts: pa.Array, paths: pa.Array) -> pa.Array:
        matches = list(map(trie.value.match, hosts.to_pylist(), paths.to_pylist()))
        return pa.array(
            matches, pa.struct({"rule": pa.string(), "verdict": pa.string()})
        )

    url = col("url").cast("string")
    best_match = match_rules("host", "path")
    return pages.withColumns(
        {"host": url_host(url), "path": url_path(url)}
    ).withColumns(
        {
            "rule": best_match["rule"],
            "verdict": coalesce(best_match["verdict"], lit(default)),
        }
    )
