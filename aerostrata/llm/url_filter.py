"""Match URLs against allow and block rules using hashed host-suffix and path-prefix expressions.

Testing every rule against every URL would require a cross join. Instead, each URL is expanded into a few
candidate expressions, which are equi-joined to the rules on a four-byte hash prefix.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    call_function,
    coalesce,
    col,
    concat,
    explode_outer,
    flatten,
    greatest,
    left,
    lit,
    lpad,
    raise_error,
    regexp_extract,
    regexp_replace,
    replace,
    rtrim,
    sha2,
    size,
    split,
    struct,
    substring,
    substring_index,
    transform,
    try_url_decode,
    unhex,
    when,
)

from aerostrata.frames import checkpoint_with_metrics
from aerostrata.llm.copies import (
    SOURCE_PARTITION,
    aggregate_per_row,
    with_source_partition,
)
from aerostrata.llm.texts import lower_ascii
from aerostrata.operators.joins import lookup_join

RULES_SCHEMA = "verdict string, host string, path string"
VERDICTS = ("allow", "block")

# Longer rules raise an error. This bounds the list of rule lengths collected to the driver.
MAX_RULE_LENGTH = 8192

_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"


def url_host(url: Column) -> Column:
    """Extract the ASCII-lowercased host, from the first ``://`` up to ``/``, ``?`` or ``#``. Empty if absent."""
    return lower_ascii(
        regexp_extract(coalesce(url, lit("")), _HOST_AND_PATH_PATTERN, 1)
    )


def url_path(url: Column) -> Column:
    """Extract the path, from the end of the host up to ``?`` or ``#``. Empty if absent."""
    return regexp_extract(coalesce(url, lit("")), _HOST_AND_PATH_PATTERN, 2)


def _canonical_host(host: Column) -> Column:
    """Strip the user info, port and trailing dots from ``host``."""
    return rtrim(
        regexp_replace(substring_index(host, "@", -1), r":\d*\z", ""), lit(".")
    )


def _canonical_path(path: Column) -> Column:
    """Make ``path`` absolute, percent-decode it if its escapes are valid, and resolve empty, ``.`` and ``..`` segments."""

    def resolve_segment(segments: Column, segment: Column) -> Column:
        parent = F.slice(segments, 1, greatest(size(segments) - 1, lit(1)))
        return when(segment == "..", parent).otherwise(array_append(segments, segment))

    absolute = concat(
        lit("/"), coalesce(try_url_decode(replace(path, lit("+"), lit("%2B"))), path)
    )
    normalized = regexp_replace(
        regexp_replace(absolute, r"/\.\.?\z", "$0/"), r"/\.?(?=/)", ""
    )
    resolved = array_join(
        aggregate(
            split(normalized, "/"), array().cast("array<string>"), resolve_segment
        ),
        "/",
    )
    return when(normalized.contains("/../"), resolved).otherwise(normalized)


def read_rules(spark: SparkSession, path: str, verdict: str) -> DataFrame:
    """Read one ``host`` or ``host/path`` rule per line and assign each the given ``verdict``. ``#`` starts a comment."""
    entry = regexp_extract("value", r"^\s*([^\s#]*)", 1)
    columns = (
        lit(verdict),
        substring_index(entry, "/", 1),
        regexp_extract(entry, "/.*", 0),
    )
    return (
        spark.read.text(path)
        .select(*columns)
        .toDF("verdict", "host", "path")
        .filter("host <> ''")
    )


def _digest(host: Column, path: Column) -> Column:
    return unhex(sha2(concat(host, lit("?"), path), 256))


def _build_rule_index(rules: DataFrame, prefix_bytes: int) -> DataFrame:
    """Compute each rule's digest and ``precedence``. Higher precedence values take priority."""
    host = lower_ascii(col("host"))
    path = coalesce("path", lit(""))
    rule = concat(host, path)
    is_valid = col("verdict").isin(*VERDICTS) & (F.length(rule) <= MAX_RULE_LENGTH)
    verdict = when(is_valid, col("verdict")).otherwise(
        raise_error(concat(lit("invalid URL rule: "), rule))
    )
    precedence = struct(
        F.length(rule), F.length(host), verdict.alias("verdict"), rule.alias("rule")
    )
    return rules.filter("host <> '' AND verdict IS NOT NULL").select(
        substring(_digest(host, path), 1, prefix_bytes).alias("hash_prefix"),
        _digest(host, path).alias("rule_digest"),
        precedence.alias("precedence"),
        size(split(host, r"\.")).alias("labels"),
        F.length(path).alias("path_length"),
    )


def _expression_digests(label_counts: list[int], path_lengths: list[int]) -> Column:
    """Hash every combination of ``host`` suffix and ``path`` prefix, limited to lengths that occur in the rules."""
    host, path = col("host"), col("path")
    counts = F.filter(
        lit(label_counts).cast("array<int>"),
        lambda count: count <= size(split(host, r"\.")),
    )
    lengths = F.filter(
        lit(path_lengths).cast("array<int>"), lambda length: length <= F.length(path)
    )

    def hash_path_prefixes(label_count: Column) -> Column:
        suffix = call_function("substring_index", host, lit("."), -label_count)
        return transform(lengths, lambda length: _digest(suffix, left(path, length)))

    return flatten(transform(counts, hash_path_prefixes))


def classify_urls(
    pages: DataFrame,
    rules: DataFrame,
    default: str = "allow",
    key: str = "page_id",
    url_col: str = "url",
    prefix_bytes: int = 4,
    canonical: bool = False,
) -> DataFrame:
    """Return each page's ``key``, ``url``, ``host`` and ``path`` with its best matching ``rule`` and ``verdict``.

    ``rules`` must follow ``RULES_SCHEMA``. A rule matches its host and all subdomains when its path is a
    prefix of the URL's path. The longest rule takes precedence; ties go to the longer host, then to block
    over allow. If no rule matches, as for a null or empty URL or one without ``://``, ``rule`` is null and
    the verdict is ``default``. A null rule path is treated as empty; rules without a host or verdict are ignored.

    Hosts and paths are matched as written. With ``canonical``, they are first canonicalized so that
    user info, ports, trailing dots, percent-encoding or ``..`` cannot be used to bypass a rule.

    Duplicate rows and null keys are classified normally, other columns are ignored, and empty input
    returns no rows. The number of expressions is bounded by the rules, regardless of URL length. The rules are
    broadcast if small enough. Otherwise the join is salted to avoid skew, since one rule may match most pages.
    """
    if default not in VERDICTS:
        raise ValueError(f"the default must be one of {VERDICTS}")
    rule_index, (rule_count, label_counts, path_lengths) = checkpoint_with_metrics(
        _build_rule_index(rules, prefix_bytes).distinct(),
        "count(*)",
        "collect_set(labels)",
        "collect_set(path_length)",
    )
    host = url_host(col("url"))
    path = url_path(col("url"))
    if canonical:
        host = _canonical_host(host)
        path = _canonical_path(path)
    urls = with_source_partition(
        pages.select(col(key).alias("key"), col(url_col).alias("url"))
    )
    parsed = urls.withColumns({"host": host, "path": path})
    digests = _expression_digests(sorted(label_counts), sorted(path_lengths))
    # Each page gets a sentinel row with a null digest. Its join key is too long to match a rule and varies to avoid skew.
    expressions = parsed.withColumn(
        "digest", explode_outer(array_append(digests, lit(None).cast("binary")))
    )
    sentinel_prefix = lpad(
        F.hex(F.hash(SOURCE_PARTITION, "key", "url")), prefix_bytes + 8, "0"
    ).cast("binary")
    probes = expressions.withColumn(
        "hash_prefix", coalesce(substring("digest", 1, prefix_bytes), sentinel_prefix)
    )
    candidates = lookup_join(
        probes,
        rule_index.drop("labels", "path_length"),
        ["hash_prefix"],
        [SOURCE_PARTITION, "key", "url"],
        "left",
        rule_count,
    )
    best_match = F.max(
        when(col("digest") == col("rule_digest"), col("precedence"))
    ).alias("winner")
    classified = aggregate_per_row(
        candidates, ["key", "url", "host", "path"], col("digest").isNull(), best_match
    )
    verdict = coalesce("winner.verdict", lit(default)).alias("verdict")
    return classified.select(
        col("key").alias(key), "url", "host", "path", "winner.rule", verdict
    )
