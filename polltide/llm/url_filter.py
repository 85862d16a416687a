"""URL allow/block filtering using a broadcast trie of reversed host labels and path segments.

``example.net/en/`` is stored as net -> example -> (path) "" -> en. A lookup traverses the URL's host labels and,
from each matching host node, its path segments, so its cost is independent of the number of rules.
"""

import math
import string
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    greatest,
    lit,
    pmod,
    regexp_extract,
    translate,
    when,
    xxhash64,
)

from polltide.core.scratch import IterationTable
from polltide.llm.batches import (
    Columns,
    make_batch_udf,
    broadcast_object,
    sanitise_text,
)

ALLOW, BLOCK = "allow", "block"

# Characters of rule text per trie. Larger rule sets are sharded across several tries, applied sequentially.
MAX_TRIE_CHARS = 4_000_000

# Sentinel keys for a host's path subtree and the rules ending at a node. They can't collide with labels or segments.
_PATHS, _ENDINGS = 0, 1

# Matches are compared field by field, so the field order defines rule precedence.
_MATCH_FIELDS = "length int, host_length int, blocks boolean, rule string"
_NO_MATCH = (-1, -1, False, None)


def classify_urls(
    pages: DataFrame,
    rules: DataFrame,
    default: str = ALLOW,
    max_trie_chars: int = MAX_TRIE_CHARS,
) -> DataFrame:
    """Return page_id, host, path, the matched ``rule`` (or null) and verdict per row of ``pages`` (page_id, url).

    The host runs from the first ``://`` to ``/``, ``?`` or ``#``, with ASCII letters lowercased, and the path
    continues to ``?`` or ``#``. ``rules`` has host, path and verdict columns. A rule matches its host and all
    subdomains if its path is a prefix of the URL's. The longest matching rule takes precedence, with ties going
    to the longer host and then to a block rule. Unmatched URLs get ``default``.

    A URL that is null or lacks ``://`` has an empty host and path. A rule with a null path matches every path, and
    one without a host or verdict is ignored. Any verdict other than allow or block raises ``ValueError``. Rules are
    deduplicated. Duplicate pages and null ids are preserved, and empty input returns no rows.
    """
    rules = rules.filter("host != '' AND verdict IS NOT NULL").select(
        _ascii_lower(col("host")).alias("host"),
        sanitise_text("path").alias("path"),
        "verdict",
    )
    n_chars, n_invalid = rules.agg(
        F.sum(F.length("host") + F.length("path")),
        count_if(~col("verdict").isin(ALLOW, BLOCK)),
    ).first()
    if n_invalid or default not in (ALLOW, BLOCK):
        raise ValueError(f"A verdict is either {ALLOW} or {BLOCK}")
    n_shards = math.ceil((n_chars or 1) / max_trie_chars)

    def match_shard(shard: int) -> Column:
        shard_rules = (
            rules.filter(pmod(xxhash64("host", "path"), lit(n_shards)) == shard)
            .distinct()
            .collect()
        )
        trie = broadcast_object(pages.sparkSession, RuleTrie(shard_rules))
        return make_batch_udf(
            lambda hosts, paths: trie.value.best_matches(hosts, paths), _MATCH_FIELDS
        )("host", "path")

    host, path = (
        regexp_extract(sanitise_text("url"), r"://([^/?#]*)([^?#]*)", group)
        for group in (1, 2)
    )
    urls = pages.select("page_id", _ascii_lower(host).alias("host"), path.alias("path"))
    urls = urls.withColumn("match", match_shard(0))
    table = IterationTable()
    for shard in range(1, n_shards):
        urls = table.advance(urls).withColumn(
            "match", greatest("match", match_shard(shard))
        )
    verdict = (
        when(col("match.rule").isNull(), default)
        .when(col("match.blocks"), BLOCK)
        .otherwise(ALLOW)
    )
    return urls.select(
        "page_id", "host", "path", "match.rule", verdict.alias("verdict")
    )


class RuleTrie:
    """Trie of URL rules as nested dictionaries. Text after a rule's last slash is matched as a segment prefix."""

    def __init__(self, rules: Iterable[tuple[str, str, str]]):
        self._root: dict = {}
        for host, path, verdict in rules:
            *segments, segment_prefix = path.split("/")
            node = self._root
            for key in (
                *reversed(host.split(".")),
                _PATHS,
                *segments,
                _ENDINGS,
                len(segment_prefix),
            ):
                node = node.setdefault(key, {})
            match = (len(host + path), len(host), verdict == BLOCK, host + path)
            node[segment_prefix] = max(match, node.get(segment_prefix, match))

    def best_matches(self, hosts: pa.Array, paths: pa.Array) -> Columns:
        """Return the highest-precedence matching rule for each URL."""
        urls = zip(hosts.to_pylist(), paths.to_pylist())
        matches = [
            max(self._fitting(host, path), default=_NO_MATCH) for host, path in urls
        ]
        return dict(
            zip(("length", "host_length", "blocks", "rule"), map(list, zip(*matches)))
        )

    def _fitting(self, host: str, path: str) -> Iterator[tuple]:
        segments = path.split("/")
        for host_node in _walk_trie(self._root, reversed(host.split("."))):
            for node, segment in zip(
                _walk_trie(host_node, [_PATHS, *segments]), segments
            ):
                for length, matches_by_prefix in node.get(_ENDINGS, {}).items():
                    if segment[:length] in matches_by_prefix:
                        yield matches_by_prefix[segment[:length]]


def _walk_trie(node: dict, keys: Iterable) -> Iterator[dict]:
    for key in keys:
        if key not in node:
            return
        node = node[key]
        yield node


def _ascii_lower(text: Column) -> Column:
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)
