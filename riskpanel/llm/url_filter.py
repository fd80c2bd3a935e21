"""Filter URLs against allowlist and blocklist rules, using only built-in DataFrame functions.

Each URL is expanded into the expressions a rule could match: every host suffix combined with every path prefix. These
are equi-joined to the rules on a SHA-256 hash prefix, so the cost per URL does not grow with the number of rules.
Candidate matches are then verified against the full digest, and the rule with the highest precedence is selected.
"""

from __future__ import annotations

from collections.abc import Iterable
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    call_function,
    coalesce,
    col,
    collect_set,
    concat,
    conv,
    explode,
    inline,
    length,
    lit,
    regexp_extract,
    sha2,
    size,
    split,
    struct,
    substring,
    transform,
    translate,
)

from riskpanel.operators.skew import lookup_join

ALLOW = "allow"
BLOCK = "block"

_HOST_AND_PATH_PATTERN = "://([^/?#]*)([^?#]*)"


def url_host(url: Column) -> Column:
    """Extract the ASCII-lowercased host, from the first ``://`` up to ``/``, ``?`` or ``#``. Empty if there is none."""
    return _ascii_lower(
        coalesce(regexp_extract(url, _HOST_AND_PATH_PATTERN, 1), lit(""))
    )


def url_path(url: Column) -> Column:
    """Extract the path, from the end of the host up to ``?`` or ``#``. Empty if there is none."""
    return coalesce(regexp_extract(url, _HOST_AND_PATH_PATTERN, 2), lit(""))


def create_rules_df(
    spark: SparkSession, rules: Iterable[tuple[str, str, str]]
) -> DataFrame:
    """Build the rules DataFrame for :func:`apply_url_rules` from a small list of ``(verdict, host, path)`` tuples."""
    rule_array = array(*(struct(*map(lit, rule)) for rule in rules))
    typed_rules = rule_array.cast(
        "array<struct<verdict: string, host: string, path: string>>"
    )
    return spark.range(1, numPartitions=1).select(inline(typed_rules))


def apply_url_rules(
    pages: DataFrame, rules: DataFrame, default: str = ALLOW, prefix_bytes: int = 4
) -> DataFrame:
    """Return ``page_id``, ``host``, ``path``, the matched ``rule`` and the ``verdict`` for each page.

    ``pages`` has columns ``page_id`` and ``url``. ``rules`` has ``verdict``, ``host`` and ``path`` and may be any size.
    A rule matches its host and all subdomains if the URL path starts with the rule's path. The longest rule takes
    precedence, with ties broken in favor of block rules and then the longer host. If no rule matches, ``rule`` is null
    and the verdict is ``default``.

    A null URL, or one without ``://``, has an empty host and path. Duplicate rows and null IDs are evaluated like any
    other row, and empty input returns no rows. A rule with a null path applies to the entire host. Rules with no host,
    no verdict, or a non-empty path that does not start with a slash are ignored.
    """
    if not 1 <= prefix_bytes <= 7:
        raise ValueError("prefix_bytes must be from 1 to 7")
    url = col("url").cast("string")
    parsed = pages.select(
        "page_id", url_host(url).alias("host"), url_path(url).alias("path")
    )
    urls = parsed.select(struct("*").alias("page"))

    valid_rules = _prepare_rules(rules)
    deduplicated_rules = valid_rules.groupBy("expression").agg(
        F.max("precedence").alias("precedence")
    )
    rule_index = _with_hash_prefix(deduplicated_rules, prefix_bytes).withColumnRenamed(
        "digest", "rule_digest"
    )
    candidates = lookup_join(
        _with_hash_prefix(_generate_url_expressions(urls, valid_rules), prefix_bytes),
        rule_index,
        ["prefix"],
        "page",
    )
    best_matches = (
        candidates.filter("digest = rule_digest")
        .groupBy("page")
        .agg(F.max("precedence").alias("winner"))
    )

    verdict = coalesce("winner.verdict", lit(default)).alias("verdict")
    return urls.join(best_matches, "page", "left").select(
        "page.*", "winner.rule", verdict
    )


def _prepare_rules(rules: DataFrame) -> DataFrame:
    path = coalesce("path", lit(""))
    normalized = rules.select(
        "verdict", _ascii_lower(col("host")).alias("host"), path.alias("path")
    )
    valid_rules = normalized.filter(
        "verdict IS NOT NULL AND host <> '' AND (path = '' OR startswith(path, '/'))"
    )
    rule = concat("host", "path")
    precedence = struct(
        length(rule),
        col("verdict") == BLOCK,
        length("host"),
        rule.alias("rule"),
        "verdict",
    )
    return valid_rules.select(
        "host", "path", rule.alias("expression"), precedence.alias("precedence")
    )


def _generate_url_expressions(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """Explode each URL into its combinations of host suffix and path prefix.

    Only host label counts and path lengths that occur in ``rules`` are used, which bounds the fan-out for long URLs.
    """
    rule_sizes = rules.agg(
        collect_set(size(split("host", r"\."))), collect_set(length("path"))
    ).first()
    label_counts, path_lengths = (
        lit(sorted(sizes)).cast("array<int>") for sizes in rule_sizes
    )
    host = col("page.host")
    path = col("page.path")
    suffixes = array_distinct(
        transform(
            label_counts, lambda n: call_function("substring_index", host, lit("."), -n)
        )
    )
    prefixes = array_distinct(transform(path_lengths, lambda n: substring(path, 1, n)))
    hosts = urls.select(
        "page", prefixes.alias("prefixes"), explode(suffixes).alias("suffix")
    )
    host_path_pairs = hosts.select(
        "page", "suffix", explode("prefixes").alias("path_prefix")
    )
    return host_path_pairs.select(
        "page", concat("suffix", "path_prefix").alias("expression")
    )


def _with_hash_prefix(df: DataFrame, prefix_bytes: int) -> DataFrame:
    hashed = df.withColumn("digest", sha2("expression", 256)).drop("expression")
    return hashed.withColumn(
        "prefix", conv(substring("digest", 1, 2 * prefix_bytes), 16, 10).cast("long")
    )


def _ascii_lower(text: Column) -> Column:
    return translate(text, ascii_uppercase, ascii_lowercase)
