"""Match URLs against allow and block rules with a sort-merge range join, using only built-in functions.

With its labels reversed, a host is a prefix of all its subdomains, and keys that share a prefix form an interval in
sort order. These intervals are nested or disjoint, so a sweep in key order can track the open ones on a stack. The
first sweep finds the stack of matching rule hosts for each URL. The second, over host and path together, finds the
stack of matching path rules for each of those hosts. Rules and URLs are range-partitioned together into balanced
partitions, so neither table is broadcast, and a host with a third of the URLs is spread over a third of the tasks.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from policymill.functions.columns import column
from policymill.llm.documents import ascii_lower
from policymill.operators.frames import require_columns
from policymill.operators.joins import broadcast_if_small, join_group_aggregates
from policymill.operators.ranking import with_running_totals
from policymill.sources.scratch import stage

VERDICTS = ("allow", "block")

_HOST_AND_PATH = r"://([^/?#]*)([^?#]*)"
_OPEN, _PROBE, _CLOSE = 0, 1, 2
# This byte never occurs in UTF-8, so `prefix + _MAX_BYTE` sorts after every key that starts with the prefix.
_MAX_BYTE = b"\xff"


def _reversed_host_key(host: Column) -> Column:
    """'www.example.org' as 'org.example.www.'; the last dot keeps 'example.org' from covering 'examples.org'."""
    return F.concat(F.array_join(F.reverse(F.split(host, r"\.")), "."), F.lit("."))


def _forward_fill(
    events: DataFrame, order_by: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Forward-fill nulls in `columns`, carrying the last non-null value across range partitions."""
    partitioned = stage(
        events.repartitionByRange(*order_by).withColumn("slice", F.spark_partition_id())
    )
    sort_key = F.struct(*order_by)
    last_values = [
        F.max_by(name, F.when(F.col(name).isNotNull(), sort_key)).alias(name)
        for name in columns
    ]
    preceding_partitions = Window.orderBy("slice").rowsBetween(
        Window.unboundedPreceding, -1
    )
    carried_values = F.struct(
        *[
            F.last(name, ignorenulls=True).over(preceding_partitions).alias(name)
            for name in columns
        ]
    )
    initial_values = broadcast_if_small(
        partitioned.groupBy("slice")
        .agg(*last_values)
        .select("slice", carried_values.alias("inherited"))
    )

    running_window = (
        Window.partitionBy("slice")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    fill_exprs = {
        name: F.coalesce(
            F.last(name, ignorenulls=True).over(running_window), f"inherited.{name}"
        )
        for name in columns
    }
    repartitioned = partitioned.join(initial_values, "slice").repartitionById(
        max(initial_values.count(), 1), "slice"
    )
    return repartitioned.withColumns(fill_exprs).select(*events.columns)


def find_matching_prefixes(probes: DataFrame, prefixes: DataFrame) -> DataFrame:
    """For each (`key`, `probe`) row, return the `stack` of `value`s for all prefixes of its key, shortest first.

    `prefixes` must have one row per `key` and no null `value`.
    """
    key = F.col("key").cast("binary")
    endpoints = F.stack(
        F.lit(2), key, F.lit(_OPEN), F.concat(key, F.lit(_MAX_BYTE)), F.lit(_CLOSE)
    ).alias("key", "event")
    is_open = F.col("event") == _OPEN
    bounds = with_running_totals(
        prefixes.select(endpoints, "value"),
        F.when(is_open, 1).otherwise(-1),
        ["key", "event"],
    )
    depth = F.col("running_total").cast("int")

    # Slot n of the stack holds the value that was last pushed at depth n.
    max_depth = bounds.agg(F.max(depth)).first()[0] or 1
    slots = {
        f"slot_{level}": F.when(is_open & (depth == level), F.col("value"))
        for level in range(1, max_depth + 1)
    }
    stack_events = bounds.withColumns(slots).select(
        "key", "event", depth.alias("depth"), *slots
    )
    probe_events = probes.select(
        key.alias("key"),
        F.lit(_PROBE).alias("event"),
        F.hash("probe").alias("salt"),
        "probe",
    )
    events = stack_events.unionByName(probe_events, allowMissingColumns=True)
    return (
        _forward_fill(events, ["key", "event", "salt"], ["depth", *slots])
        .where(F.col("event") == _PROBE)
        .select(
            "probe",
            F.slice(F.array(*slots), 1, F.coalesce("depth", F.lit(0))).alias("stack"),
        )
    )


def _normalize_rules(rules: DataFrame) -> DataFrame:
    verdict = F.col("verdict")
    validated = F.when(verdict.isin(*VERDICTS), verdict).otherwise(
        F.raise_error(f"a verdict must be one of {VERDICTS}")
    )
    return (
        require_columns(rules, ["host", "path", "verdict"])
        .where(F.col("host").isNotNull() & verdict.isNotNull())
        .groupBy(
            ascii_lower(F.col("host")).alias("host"),
            F.coalesce("path", F.lit("")).alias("path"),
        )
        .agg(F.bool_or(validated == "block").alias("blocks"))
    )


def _match_longest_rules(distinct_urls: DataFrame, rules: DataFrame) -> DataFrame:
    """Add `rule` and `blocks` to distinct (`host`, `path`) pairs; both are null if no rule matches."""
    host_key = _reversed_host_key(F.col("host")).alias("key")
    host_prefixes = rules.select(host_key, F.col("host").alias("value")).distinct()
    host_stacks = find_matching_prefixes(
        distinct_urls.select(host_key, F.struct("*").alias("probe")), host_prefixes
    )

    # '?' is a safe separator because no host or path contains it. A URL with no matching host gets a null key.
    host_matches = stage(
        host_stacks.select("probe", F.explode_outer("stack").alias("rule_host"))
    )
    probes = host_matches.select(
        F.concat("rule_host", F.lit("?"), "probe.path").alias("key"), "probe"
    )
    rule_name = F.concat("host", "path")
    rank = F.struct(
        F.length(rule_name).alias("size"),
        F.length("host").alias("host_size"),
        rule_name.alias("rule"),
        "blocks",
    )
    path_prefixes = rules.select(
        F.concat("host", F.lit("?"), "path").alias("key"), rank.alias("value")
    )
    best_match = F.max(F.try_element_at("stack", F.lit(-1))).alias("best")
    return (
        find_matching_prefixes(probes, path_prefixes)
        .groupBy("probe")
        .agg(best_match)
        .select("probe.*", "best.rule", "best.blocks")
    )


def apply_url_rules(
    pages: DataFrame,
    rules: DataFrame,
    default: str = "allow",
    id_column: str = "page_id",
    url_column: str = "url",
) -> DataFrame:
    """Return one row per page with `page_id`, `host`, `path`, the matched `rule` (or null) and the `verdict`.

    `rules` has `host`, `path` and `verdict` (allow or block). A rule matches URLs on its host or any subdomain whose
    path starts with the rule's path. The rule with the longest combined host and path takes precedence, with ties
    broken by the longer host. Duplicate rules with conflicting verdicts resolve to block. If no rule matches, `default`
    applies. A rule with a null host or verdict is ignored, and one without a path matches every path.

    The host follows the first '://' and is ASCII-lowercased; the path ends before '?' or '#'. Both are empty if the
    URL is null or lacks '://'. Duplicate rows and null ids are preserved, long URLs are not truncated, and other
    columns are ignored. Empty input gives an empty result.
    """
    if default not in VERDICTS:
        raise ValueError(f"default must be one of {VERDICTS}")
    url = F.coalesce(column(url_column), F.lit(""))
    urls = require_columns(pages, [id_column, url_column]).select(
        column(id_column).alias("page_id"),
        ascii_lower(F.regexp_extract(url, _HOST_AND_PATH, 1)).alias("host"),
        F.regexp_extract(url, _HOST_AND_PATH, 2).alias("path"),
    )
    url_counts = urls.groupBy("host", "path").agg(F.count("*").alias("pages"))
    rule_matches = _match_longest_rules(url_counts, stage(_normalize_rules(rules)))
    verdict = (
        F.when(F.col("blocks"), "block")
        .when(~F.col("blocks"), "allow")
        .otherwise(default)
    )
    urls_with_rules = join_group_aggregates(
        urls, rule_matches, ["host", "path"], size="pages"
    )
    return urls_with_rules.select(
        "page_id", "host", "path", "rule", verdict.alias("verdict")
    )
