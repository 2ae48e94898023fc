"""Allow or block URLs by host and path rules, using a sort-merge range join.

With its labels reversed, as in ``com.example.www.``, a host is a prefix of all its subdomains, and
keys sharing a prefix form an interval in sort order. These intervals are nested or disjoint, so a
sweep over sorted rules and URLs can track the active rules on a stack. Only the top is ever needed:
the first sweep finds the longest rule host matching a URL, and the second finds the longest
matching path prefix for that host and each of its parent domains.

Neither side is broadcast, so the rule table can be as large as the URL table. URL keys are salted,
which spreads a hot host or heavily duplicated URL across slices in proportion to its row count.
"""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    concat,
    explode,
    explode_outer,
    inline,
    last,
    length,
    lit,
    monotonically_increasing_id,
    reverse,
    sequence,
    size,
    split,
    struct,
    substring,
    transform,
    unhex,
    when,
    xxhash64,
)

from shorecount.llm.columns import ascii_lower, let, null_to_empty, index_range
from shorecount.llm.ranges import BOUND_BYTES, slice_bounds, find_slice_index
from shorecount.llm.urls import canonical_host, canonical_path, url_host, url_path
from shorecount.session import checkpoint

ALLOW, BLOCK = "allow", "block"

# Bytes that never occur in UTF-8: a key field separator, and a sentinel that sorts after any suffix.
_SEPARATOR, _BEYOND = b"\xfe", b"\xff"

# Length of the key prefix used to assign a slice. Leaves room for the salt at any key length.
_ROUTING_KEY_BYTES = BOUND_BYTES - 9


def apply_url_rules(
    pages: DataFrame, rules: DataFrame, default: str = ALLOW, canonical: bool = False
) -> DataFrame:
    """Return the ``host``, ``path``, matched ``rule`` and ``verdict`` for each ``(page_id, url)``.

    A rule ``(host, path, verdict)`` matches its host and all subdomains if its path is a prefix of
    the URL's path. The longest rule takes precedence, with ties broken by the longer host. If no
    rule matches, ``rule`` is null and the verdict is ``default``.

    Hosts and paths are matched as written. With ``canonical`` they are first normalised as a server
    would, so ports, percent-encoding and ``..`` cannot bypass a rule written in canonical form.

    Each input row yields one output row, including duplicates and null ids. A URL that is null or
    lacks ``://`` has an empty host and path. A rule with a null path matches every path, rules
    without a host or verdict are ignored, and block takes precedence between otherwise equal rules.
    Long URLs are matched without truncation. Other columns are ignored; either table may be empty.
    """
    rules = checkpoint(_rank_rules(rules))
    extract_host, extract_path = (
        (canonical_host, canonical_path) if canonical else (url_host, url_path)
    )
    # The row id distinguishes duplicate rows; the checkpoint keeps it stable across retries.
    row_id = monotonically_increasing_id().alias("number")
    page = struct(
        row_id,
        "page_id",
        extract_host("url").alias("host"),
        extract_path("url").alias("path"),
    )
    urls = checkpoint(pages.select(page.alias("page"))).withColumn(
        "key", _host_key("page.host")
    )

    rule_hosts = rules.selectExpr("host_key AS key", "host_key AS entry").distinct()
    domains = explode_outer(_domain_keys("top")).alias("host_key")
    host_candidates = checkpoint(
        _with_longest_prefix_match(urls, rule_hosts).select("page", domains)
    )
    path_matches = _with_longest_prefix_match(
        host_candidates.select("page", _path_key("page.path")),
        rules.select(_path_key("path"), "entry"),
    )
    best_matches = path_matches.groupBy("page").agg(F.max("top").alias("winner"))
    verdict = coalesce("winner.verdict", lit(default)).alias("verdict")
    return best_matches.select(
        "page.page_id", "page.host", "page.path", "winner.rule", verdict
    )


def _rank_rules(rules: DataFrame) -> DataFrame:
    """Deduplicate rules by host and path, and build an ``entry`` that sorts by precedence."""
    valid_rules = rules.filter((col("host") != "") & col("verdict").isNotNull())
    deduplicated = valid_rules.groupBy(
        ascii_lower("host").alias("host"), null_to_empty("path").alias("path")
    ).agg(F.max(struct(col("verdict") == BLOCK, "verdict"))["verdict"].alias("verdict"))
    rule = concat("host", "path")
    entry = struct(length(rule), length("host"), rule.alias("rule"), "verdict")
    return deduplicated.select(
        _host_key("host").alias("host_key"), "path", entry.alias("entry")
    )


def _host_key(host: str) -> Column:
    reversed_host = array_join(reverse(split(host, r"\.")), ".")
    return concat(reversed_host, lit(".")).cast("binary")


def _path_key(path: str) -> Column:
    host_key = coalesce("host_key", lit(b""))
    return concat(host_key, lit(_SEPARATOR), col(path).cast("binary")).alias("key")


def _domain_keys(host_key: str) -> Column:
    """Return the keys of a host and all of its parent domains."""

    def build_keys(labels: Column) -> Column:
        def build_key(last_index: Column) -> Column:
            return concat(array_join(F.slice(labels, 1, last_index + 1), "."), lit("."))

        return transform(index_range(size(labels) - 1), build_key).cast("array<binary>")

    return let(split(col(host_key).cast("string"), r"\."), build_keys)


def _with_longest_prefix_match(
    keyed_pages: DataFrame, prefixes: DataFrame
) -> DataFrame:
    """Return each ``page`` with the entry of its longest matching prefix as ``top``, or null."""
    separator = lit(_SEPARATOR)
    upper_sentinel = lit(_BEYOND)
    routing_key = substring("key", 1, _ROUTING_KEY_BYTES)
    salted_key = concat(routing_key, separator, unhex(F.hex(xxhash64("page"))))
    bounds = slice_bounds(keyed_pages, salted_key)
    position = concat("key", separator).alias("position")
    probes = keyed_pages.select(
        find_slice_index(salted_key, bounds).alias("slice"), position, "page"
    )

    # Replicate each interval to every slice it overlaps, so slices can be swept independently.
    overlapping_slices = sequence(
        find_slice_index(routing_key, bounds),
        find_slice_index(concat(routing_key, upper_sentinel), bounds),
    )
    push = struct(col("key").alias("position"), lit(1).alias("step"), "entry")
    pop = struct(
        concat("key", upper_sentinel).alias("position"), lit(-1).alias("step"), "entry"
    )
    intervals = prefixes.withColumn("slice", explode(overlapping_slices))
    events = intervals.select("slice", inline(array(push, pop)))

    def running_window(*partition_cols: str) -> WindowSpec:
        window = Window.partitionBy("slice", *partition_cols).orderBy("position")
        return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)

    # The top of the stack is the last entry pushed at the current stack height.
    pushed_entry = when(col("step") == 1, col("entry"))
    return (
        events.unionByName(probes, allowMissingColumns=True)
        .withColumn("height", F.sum("step").over(running_window()))
        .withColumn(
            "top", last(pushed_entry, ignorenulls=True).over(running_window("height"))
        )
        .filter(col("step").isNull())
        .select("page", "top")
    )
