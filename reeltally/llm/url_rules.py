"""Match URLs to allow and block rules with a sort-merge range join, using only built-in functions.

With its labels reversed, a host is a prefix of all its subdomains, and the keys that share a prefix
form an interval. The interval boundaries are sorted together with the URLs, and a sweep-line pass
tracks the stack of active rules. A second pass does the same for the paths under each host.
Neither rules nor URLs are broadcast, and a skewed host is spread across range partitions.
"""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_max,
    coalesce,
    col,
    concat,
    count,
    explode,
    inline,
    length,
    lit,
    regexp_extract,
    reverse,
    sequence,
    split,
    struct,
    when,
    xxhash64,
)

from reeltally.llm.corpus import ascii_lower
from reeltally.operators.keyed import stack
from reeltally.operators.ordered import forward_fill, running_totals
from reeltally.session import checkpoint

ALLOW, BLOCK = "allow", "block"

_HOST_AND_PATH = r"://([^/?#]*)([^?#]*)"

# These bytes never occur in UTF-8: a host/path separator and an upper bound for prefix ranges.
_THEN_PATH, _PAST_ALL = b"\xfe", b"\xff"


def create_rule_table(
    spark: SparkSession, rules: Iterable[tuple[str, str, str]]
) -> DataFrame:
    """Create a rules DataFrame from (verdict, host, path) tuples."""
    rule_array = array(*(struct(*map(lit, rule)) for rule in rules))
    typed_rules = rule_array.cast(
        "array<struct<verdict: string, host: string, path: string>>"
    )
    return spark.range(1, numPartitions=1).select(inline(typed_rules))


def apply_url_rules(
    pages: DataFrame, rules: DataFrame, default: str = ALLOW
) -> DataFrame:
    """Return ``page_id``, ``host``, ``path``, ``rule`` and ``verdict`` for each row of ``pages``.

    A rule has a ``host``, a ``path`` and a ``verdict``. It matches URLs on that host or its
    subdomains whose path starts with the rule's path. The longest rule wins; ties go to the longer
    host, then to ``block``. If no rule matches, ``rule`` is null and the verdict is ``default``.

    The host follows the first ``://`` and is ASCII-lowercased; the path ends at ``?`` or ``#``.
    Both are empty if ``url`` is null or has no ``://``. Null ids and duplicate rows are preserved.
    Rules with a null host or verdict are ignored, and a null rule path matches every path.
    """
    url = coalesce(col("url").cast("string"), lit(""))
    parsed_urls = checkpoint(
        pages.select(
            "page_id",
            ascii_lower(regexp_extract(url, _HOST_AND_PATH, 1)).alias("host"),
            regexp_extract(url, _HOST_AND_PATH, 2).alias("path"),
        )
        .groupBy("page_id", "host", "path")
        .agg(count("*").alias("copies"))
    )
    rules = rules.dropna(subset=["host", "verdict"]).select(
        ascii_lower(col("host")).alias("host"),
        coalesce("path", lit("")).alias("path"),
        "verdict",
    )

    host_key = _host_key(col("host"))
    host_matches = _with_prefix_stack(
        parsed_urls.withColumn("key", host_key),
        rules.select(host_key.alias("key"), host_key.alias("value")),
    ).select(*parsed_urls.columns, explode("stack").alias("rule_host"))

    rule_name = concat("host", "path")
    precedence = struct(
        length(rule_name).alias("length"),
        length("host").alias("host_length"),
        (col("verdict") == BLOCK).alias("blocks"),
        rule_name.alias("name"),
        "verdict",
    )
    path_matches = _with_prefix_stack(
        host_matches.select(
            *parsed_urls.columns, _path_key(col("rule_host")).alias("key")
        ),
        rules.select(_path_key(host_key).alias("key"), precedence.alias("value")),
    ).select(*parsed_urls.columns, array_max("stack").alias("rule"))

    return (
        stack(parsed_urls, path_matches.filter("rule IS NOT NULL"))
        .groupBy(*parsed_urls.columns)
        .agg(F.max("rule").alias("rule"))
        .withColumn("copy", explode(sequence(lit(1), "copies")))
        .select(
            "page_id",
            "host",
            "path",
            col("rule.name").alias("rule"),
            coalesce("rule.verdict", lit(default)).alias("verdict"),
        )
    )


def _host_key(host: Column) -> Column:
    """Build a binary reverse-domain key: ``www.example.net`` becomes ``net.example.www.``."""
    labels = reverse(split(host, r"\."))
    return concat(array_join(labels, "."), lit(".")).cast("binary")


def _path_key(host_key: Column) -> Column:
    return concat(host_key, lit(_THEN_PATH), col("path").cast("binary"))


def _with_prefix_stack(pages: DataFrame, prefixes: DataFrame) -> DataFrame:
    """Add a ``stack`` column with the values of all prefixes matching ``key``, shortest first.

    An interval start writes its value to the slot at its depth, and an interval end decrements the
    depth. Prefixes are deduplicated to their maximum value, so depth is bounded by the key length.
    """
    start = struct(col("key"), lit(1).alias("step"))
    end = struct(concat("key", lit(_PAST_ALL)).alias("key"), lit(-1).alias("step"))
    boundaries = (
        prefixes.groupBy("key")
        .agg(F.max("value").alias("value"))
        .select("value", inline(array(start, end)))
    )
    boundaries = checkpoint(running_totals(boundaries, ["key"], {"depth": col("step")}))
    max_depth = boundaries.agg(F.max("depth")).first()[0] or 1

    slots = {
        f"slot_{depth}": when(
            (col("step") == 1) & (col("depth") == depth), col("value")
        )
        for depth in range(1, max_depth + 1)
    }
    # "spread" salts pages so one key can span partitions. It is null for boundaries, which sort first.
    events = stack(boundaries, pages.withColumn("spread", xxhash64(*pages.columns)))
    filled = forward_fill(events, ["key", "spread"], {"height": col("depth"), **slots})
    active_values = F.slice(array(*slots), 1, coalesce("height", lit(0)).cast("int"))
    return filled.filter("spread IS NOT NULL").select(
        *pages.columns, active_values.alias("stack")
    )
