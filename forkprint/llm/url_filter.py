"""Allows or blocks URLs by host and path rules, looked up in a broadcast trie."""

import string

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    arrow_udf,
    coalesce,
    col,
    concat,
    count,
    count_if,
    explode,
    left,
    length,
    lit,
    octet_length,
    regexp_extract,
    size,
    split,
    struct,
    transform,
    translate,
)

from forkprint.llm.frames import wrap_row, null_to_empty, stage, unwrap_row
from forkprint.runtime import broadcast_arrays

ALLOW, BLOCK = "allow", "block"
MAX_TRIE_BYTES = 4 << 20

# Sentinel keys for a host's path subtrie and a node's terminal rules. They cannot collide with a label or segment.
_PATHS, _ENDINGS = 0, 1


def extract_host(url: Column | str) -> Column:
    """Extract the host, from the first ``://`` up to ``/``, ``?`` or ``#``, and lowercase A-Z. Empty if no ``://``."""
    host = regexp_extract(null_to_empty(url), "://([^/?#]*)", 1)
    return translate(host, string.ascii_uppercase, string.ascii_lowercase)


def extract_path(url: Column | str) -> Column:
    """Extract the URL path, excluding the query string and fragment."""
    return regexp_extract(null_to_empty(url), "://[^/?#]*([^?#]*)", 1)


def evaluate_url_rules(
    pages: DataFrame,
    rules: DataFrame,
    default: str = ALLOW,
    max_trie_bytes: int = MAX_TRIE_BYTES,
) -> DataFrame:
    """Add the ``host`` and ``path`` of each row's ``url``, the matching ``rule``, and the ``verdict``.

    ``rules`` has the columns ``host``, ``path`` and ``verdict``. A rule matches URLs on its host or any subdomain
    whose path starts with the rule's path. The longest rule wins; ties go to the longer host, then to a block rule.
    If no rule matches, or the URL is null or malformed, ``rule`` is null and ``default`` applies. Hosts are matched
    as written, including any port. A rule without a path matches every path. A missing host, an unknown verdict or a
    path without a leading slash raises ``ValueError``.

    Rule sets of up to ``max_trie_bytes`` are broadcast as a trie. Larger ones use a join, with the same result.
    """
    host = translate("host", string.ascii_uppercase, string.ascii_lowercase)
    rules = rules.select(
        host.alias("host"), null_to_empty("path").alias("path"), "verdict"
    )
    is_valid = (
        col("verdict").isin(ALLOW, BLOCK)
        & col("host").rlike("^[^/]+$")
        & col("path").rlike("^(/|$)")
    )
    n_bytes, n_invalid = rules.agg(
        F.sum(octet_length(concat("host", "path"))), count("*") - count_if(is_valid)
    ).first()
    if n_invalid or default not in (ALLOW, BLOCK):
        raise ValueError(
            "Rules need a host and a path that begins with a slash; verdicts are 'allow' or 'block'."
        )

    urls = wrap_row(pages).withColumns(
        {"host": extract_host("row.url"), "path": extract_path("row.url")}
    )
    matched = (_match_by_trie if (n_bytes or 0) <= max_trie_bytes else _match_by_join)(
        urls, rules
    )
    return unwrap_row(
        matched,
        host=col("host"),
        path=col("path"),
        rule=col("match.rule"),
        verdict=coalesce("match.verdict", lit(default)),
    )


def _match_by_trie(urls: DataFrame, rules: DataFrame) -> DataFrame:
    root: dict = {}
    for host, path, verdict in rules.collect():
        node, (*parent_segments, last_segment) = root, path.split("/")
        for key in (*reversed(host.split(".")), _PATHS, *parent_segments, _ENDINGS):
            node = node.setdefault(key, {})
        node[last_segment] = max(
            node.get(last_segment, ()),
            (len(host + path), len(host), verdict, host + path),
        )
    trie = broadcast_arrays(urls.sparkSession, root)

    def match_urls(hosts: pa.Array, paths: pa.Array) -> pa.Array:
        matches = [
            _longest_match(trie.value, *url)[2:] or None
            for url in zip(hosts.to_pylist(), paths.to_pylist())
        ]
        return pa.array(
            matches, pa.struct({"verdict": pa.string(), "rule": pa.string()})
        )

    return urls.withColumn(
        "match", arrow_udf(match_urls, "verdict string, rule string")("host", "path")
    )


def _longest_match(host_node: dict, host: str, path: str) -> tuple:
    """Find the longest matching rule by traversing host labels right to left and searching each path subtrie."""
    best = ()
    for label in reversed(host.split(".")):
        if (host_node := host_node.get(label)) is None:
            break
        path_node = host_node.get(_PATHS)
        for segment in path.split("/"):
            if path_node is None:
                break
            rules = path_node.get(_ENDINGS, {})
            # A rule may end mid-segment, so check either the rules or the segment's prefixes, whichever are fewer.
            candidates = (
                rules
                if len(rules) <= len(segment)
                else (segment[:n] for n in range(len(segment) + 1))
            )
            best = max(
                [
                    best,
                    *(
                        rules.get(prefix, ())
                        for prefix in candidates
                        if segment.startswith(prefix)
                    ),
                ]
            )
            path_node = path_node.get(segment)
    return best


def _match_by_join(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """Join each distinct URL to the rule prefix lengths of its domains, then to the rules on domain and prefix."""
    labels = split("host", r"\.")
    domains = transform(
        labels,
        lambda _, index: array_join(F.slice(labels, index + 1, size(labels)), "."),
    )
    rules = stage(rules.toDF("domain", "prefix", "verdict").distinct())
    prefix_lengths = stage(
        rules.select("domain", length("prefix").alias("n_chars")).distinct()
    )
    rule = concat("domain", "prefix")
    matches = (
        urls.select("host", "path")
        .distinct()
        .withColumn("domain", explode(domains))
        .join(prefix_lengths, "domain")
        .withColumn("prefix", left("path", "n_chars"))
        .join(rules, ["domain", "prefix"])
        .groupBy("host", "path")
        .agg(
            F.max(
                struct(length(rule), length("domain"), "verdict", rule.alias("rule"))
            ).alias("match")
        )
    )
    return urls.join(stage(matches), ["host", "path"], "left")
