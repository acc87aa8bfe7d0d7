"""Point-in-time URL filtering: check each capture against the blocklist as of its fetch date.

A domain that was parked for a year, or a site that opted out last month, is filtered only for
the period in which it was listed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_position,
    array_remove,
    coalesce,
    col,
    collect_set,
    concat_ws,
    explode,
    lag,
    lead,
    length,
    lit,
    lower,
    max_by,
    nullif,
    regexp_extract,
    sha2,
    size,
    split,
    struct,
    substring_index,
    trim,
    unhex,
)

from lakewarden.functions.times import utc_date
from lakewarden.operators.joins import lookup_join
from lakewarden.sources.scratch import materialize

# Valid actions in ascending priority, used to break ties for the same pattern and date.
ACTIONS = ("remove", "allow", "block")

# Optional scheme and userinfo, host (group 1), optional port, and path (group 2).
_URL_PATTERN = (
    r"^\s*(?:(?:[A-Za-z][A-Za-z0-9+.-]*:)?//)?(?:[^/?#]*@)?"
    r"(\[[^\]/]*\]|[^:/?#\s]*)(?::[^/?#]*)?([^?#\s]*)"
)


def build_validity_intervals(entries: DataFrame) -> DataFrame:
    """Convert entries (`pattern`, `action`, `listed_on`) into non-overlapping validity intervals.

    A pattern is a host with an optional path. An entry is valid from its date (`valid_from`,
    inclusive) until the pattern's action next changes (`valid_to`, exclusive, or null if it never
    does). "remove" only closes an interval. Entries without a host, a date or a known action are
    ignored, and duplicates have no effect. Entries are deduplicated to one per pattern and day, so
    each window partition is bounded by the number of days.
    """
    priority = array_position(lit(list(ACTIONS)), lower(trim("action")))
    history_window = Window.partitionBy("host", "path").orderBy("valid_from")
    return (
        entries.select(
            array_join(_labels("pattern"), ".").alias("host"),
            array_join(_path_segments("pattern"), "/").alias("path"),
            col("listed_on").cast("date").alias("valid_from"),
            priority.alias("strength"),
        )
        .filter("host <> '' AND valid_from IS NOT NULL AND strength > 0")
        .groupBy("host", "path", "valid_from")
        .agg(lit(list(ACTIONS))[F.max("strength") - 1].alias("action"))
        .withColumn(
            "changed", ~col("action").eqNullSafe(lag("action").over(history_window))
        )
        .filter("changed")
        .withColumn("valid_to", lead("valid_from").over(history_window))
        .filter(col("action") != "remove")
        .drop("changed")
    )


def filter_captures(
    captures: DataFrame,
    entries: DataFrame,
    url_col: str = "url",
    fetched_at_col: str = "fetched_at",
) -> DataFrame:
    """Add a `blocked` flag and the matching entry's `pattern`, `valid_from` and `valid_to`.

    A pattern matches its host and all subdomains, and its path and all subpaths, on whole label
    and segment boundaries. Hosts are case-insensitive. Among the entries valid on the UTC fetch
    date, the longest host and then the longest path takes precedence, so "allow" can exempt part
    of a blocked site.

    A capture with no matching entry, no host or no timestamp is not blocked and has nulls in the
    other three columns. All rows are preserved, including duplicates, and an empty list blocks
    nothing. Existing columns with any of the four output names are replaced.

    Captures are deduplicated by URL and day before the join, so a frequent host is evaluated once
    per day. Path prefixes are generated only at the depths listed for the URL's matching hosts,
    however long the URL is, and are shuffled as fixed-size digests.
    """
    intervals = materialize(build_validity_intervals(entries))
    host = array_join(_labels(url_col), ".")
    path = array_join(_path_segments(url_col), "/")
    key_exprs = {"name": host, "path": path, "day": utc_date(fetched_at_col)}
    capture_keys = captures.select(
        *(expr.alias(name) for name, expr in key_exprs.items())
    )
    distinct_urls = materialize(
        capture_keys.filter("day IS NOT NULL AND name <> ''").distinct()
    )
    candidates = (
        lookup_join(
            distinct_urls, _match_listed_hosts(distinct_urls, intervals), ["name"]
        )
        .withColumn("address", _digest(*key_exprs))
        .withColumn("depth", explode("depths"))
        .withColumn(
            "entry", _digest("host", F.expr("substring_index(path, '/', depth)"))
        )
        .select("address", "day", "entry")
    )
    match_struct = struct(
        (col("action") == "block").alias("blocked"),
        concat_ws("/", "host", nullif("path", lit(""))).alias("pattern"),
        "valid_from",
        "valid_to",
    )
    best_matches = (
        lookup_join(
            candidates,
            intervals.withColumn("entry", _digest("host", "path")),
            ["entry"],
        )
        .filter("day >= valid_from AND (valid_to IS NULL OR day < valid_to)")
        .groupBy("address")
        .agg(
            max_by(match_struct, struct(length("host"), length("path"))).alias(
                "verdict"
            )
        )
    )

    join_key = _digest(*key_exprs.values())
    keyed_captures = captures.select(
        struct("*").alias("capture"), join_key.alias("address")
    )
    added_cols = ("blocked", "pattern", "valid_from", "valid_to")
    return lookup_join(keyed_captures, best_matches, ["address"], "left").select(
        *(
            col("capture")[c].alias(c)
            for c in captures.columns
            if c.lower() not in added_cols
        ),
        coalesce("verdict.blocked", lit(False)).alias("blocked"),
        *(f"verdict.{name}" for name in added_cols[1:]),
    )


def _labels(url_col: str) -> Column:
    return array_remove(
        split(lower(regexp_extract(url_col, _URL_PATTERN, 1)), r"\."), ""
    )


def _path_segments(url_col: str) -> Column:
    return array_remove(split(regexp_extract(url_col, _URL_PATTERN, 2), "/"), "")


def _match_listed_hosts(urls: DataFrame, intervals: DataFrame) -> DataFrame:
    """Match each captured hostname (`name`) to listed hosts that equal it or are parent domains.

    Each match includes the listed `host` and the `depths` of its paths. Hostname suffixes are
    generated only for the label counts that listed hosts under the same top-level domain have.
    """
    depth = size(array_remove(split("path", "/"), ""))
    listed_hosts = intervals.groupBy("host").agg(collect_set(depth).alias("depths"))
    label_counts = listed_hosts.groupBy(
        substring_index("host", ".", -1).alias("top")
    ).agg(collect_set(size(split("host", r"\."))).alias("lengths"))
    hostnames = urls.select(
        "name", substring_index("name", ".", -1).alias("top")
    ).distinct()
    suffixes = F.expr(
        "array_distinct(transform(lengths, n -> substring_index(name, '.', -n)))"
    )
    candidate_hosts = lookup_join(hostnames, label_counts, ["top"]).select(
        "name", explode(suffixes).alias("host")
    )
    return lookup_join(candidate_hosts, listed_hosts, ["host"])


def _digest(*cols: Column | str) -> Column:
    return unhex(sha2(concat_ws(" ", *cols), 256))
