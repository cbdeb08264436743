"""Classify crawled URLs against the blocklists and allowlists in effect at fetch time.

Each list is a changelog of timestamped entries. These are converted to validity intervals, and an
as-of join matches each capture to the entries active at fetch time. Uses only Spark expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickloom.operators.lookup import lookup_table
from tickloom.session import checkpoint

# In ascending order of precedence, used to break ties between otherwise equal entries.
ACTIONS = ("remove", "allow", "block")

# An optional scheme and user, the host, an optional port, and the path.
_URL = r"^\s*(?:(?:[a-z][a-z0-9+.-]*+:)?//)?(?:[^/?#]*@)?(\[[^\]]*\]|[^/?#:\s]*)[^/?#]*([^?#]*)"
_INTERVALS_PER_PERIOD = 16
# Characters that browsers accept as separators between host labels.
_DOTS = "[.\N{IDEOGRAPHIC FULL STOP}\N{FULLWIDTH FULL STOP}\N{HALFWIDTH IDEOGRAPHIC FULL STOP}]"


def _extract_url_component(url: Column, group: int) -> Column:
    """Extract the decoded, lowercased host or path. Backslashes become slashes, as in browsers."""
    raw = F.rtrim(F.regexp_extract(F.translate(F.lower(url), "\\", "/"), _URL, group))
    decoded = F.lower(F.try_url_decode(F.replace(raw, F.lit("+"), F.lit("%2b"))))
    return F.coalesce(decoded, raw)


def _host_labels(url: Column) -> Column:
    return F.array_remove(F.split(_extract_url_component(url, 1), _DOTS), "")


def _path_segments(url: Column) -> Column:
    raw_segments = F.filter(
        F.split(_extract_url_component(url, 2), "/"), lambda x: ~x.isin("", ".")
    )

    def apply_segment(acc: Column, segment: Column) -> Column:
        parent = F.slice(acc, 1, F.greatest(F.size(acc) - 1, F.lit(0)))
        return F.when(segment == "..", parent).otherwise(F.array_append(acc, segment))

    def resolve_dot_segments(segments: Column) -> Column:
        resolved = F.aggregate(segments, F.array().cast("array<string>"), apply_segment)
        return F.when(F.array_contains(segments, ".."), resolved).otherwise(segments)

    # Bind the segments to a lambda argument so they are evaluated once, not at every reference.
    return F.transform(F.array(raw_segments), resolve_dot_segments)[0]


def _scope_key(labels: Column, segments: Column) -> Column:
    return F.concat_ws("/", F.array_join(labels, "."), segments)


def validity_intervals(entries: DataFrame) -> DataFrame:
    """Convert entries (list_name, pattern, action, effective_at) to validity intervals.

    A pattern is a domain with an optional path, and also matches subdomains and subpaths. An entry
    is valid from ``effective_at`` until the next entry for the same list and pattern (exclusive);
    ``valid_to`` is null if there is none. A null timestamp means an unbounded start. On equal
    timestamps, the highest-precedence action is kept. Entries without a host or a known action are
    ignored.
    """
    labels = _host_labels(F.col("pattern"))
    segments = _path_segments(F.col("pattern"))
    history_window = Window.partitionBy("list_name", "scope").orderBy("valid_from")
    return (
        entries.select(
            "list_name",
            _scope_key(labels, segments).alias("scope"),
            F.size(labels).alias("labels"),
            F.size(segments).alias("segments"),
            F.col("effective_at").cast("timestamp").alias("valid_from"),
            F.array_position(F.lit(list(ACTIONS)), F.lower("action")).alias("strength"),
        )
        .filter("labels > 0 AND strength > 0")
        .groupBy("list_name", "scope", "labels", "segments", "valid_from")
        .agg(F.lit(list(ACTIONS))[F.max("strength") - 1].alias("action"))
        .withColumn("valid_to", F.lead("valid_from").over(history_window))
        .filter("action <> 'remove'")
    )


def _join_active_entries(lookup_keys: DataFrame, intervals: DataFrame) -> DataFrame:
    """Join each lookup key (scope, at) to the intervals of that scope that contain its timestamp.

    Each scope's history is bucketed into periods based on its interval count. This avoids joining
    every capture to every interval for a frequently crawled site with a long history.
    """
    scope_stats = lookup_table(
        intervals.groupBy("scope").agg(
            F.ceil(F.count("*") / _INTERVALS_PER_PERIOD).alias("periods"),
            F.coalesce(F.min("valid_from").cast("double"), F.lit(0)).alias("first"),
            (F.coalesce(F.max("valid_from").cast("double"), F.lit(0)) + 1).alias(
                "last"
            ),
        )
    )

    def get_period(time_col: str, if_null: Column) -> Column:
        bucket = F.width_bucket(
            F.col(time_col).cast("double"), "first", "last", "periods"
        )
        return F.least(F.greatest(F.coalesce(bucket, if_null), F.lit(1)), "periods")

    periods = F.sequence(
        get_period("valid_from", F.lit(1)), get_period("valid_to", F.col("periods"))
    )
    intervals_by_period = intervals.join(scope_stats, "scope").select(
        *intervals.columns, F.explode(periods).alias("period")
    )
    return (
        lookup_keys.join(scope_stats, "scope")
        .withColumn("period", get_period("at", F.col("periods")))
        .join(lookup_table(intervals_by_period), ["scope", "period"])
        .filter(
            "(valid_from <= at) IS NOT FALSE AND (valid_to IS NULL OR at < valid_to)"
        )
    )


def classify_urls(
    captures: DataFrame,
    entries: DataFrame,
    url_col: str = "url",
    time_col: str = "fetched_at",
    output_col: str = "verdict",
) -> DataFrame:
    """Add a struct column with each capture's ``blocked`` flag and best-matching list entry.

    Matching ``validity_intervals`` are ranked by longest host, then longest path, then block before
    allow, then list name. The struct holds the top match's ``action``, ``list_name``, ``pattern``
    and ``valid_from``, all null if nothing matches.

    Scheme, user, port, query and fragment are ignored; case, percent-encoding and dot segments are
    normalised. A null, empty or hostless URL matches nothing. A capture with a null timestamp uses
    the latest state of the lists. Duplicate rows get the same verdict. Lookup depth is capped at
    the deepest pattern, regardless of URL length.
    """
    intervals = checkpoint(validity_intervals(entries))
    max_labels, max_segments = intervals.agg(F.max("labels"), F.max("segments")).first()
    labels = F.col("labels")
    segments = F.col("segments")
    host_depths = F.sequence(F.lit(1), F.least(F.size(labels), F.lit(max_labels or 1)))
    path_depths = F.sequence(
        F.lit(0), F.least(F.size(segments), F.lit(max_segments or 0))
    )
    scopes = F.transform(
        host_depths,
        lambda host_depth: F.transform(
            path_depths,
            lambda path_depth: _scope_key(
                F.slice(labels, -host_depth, host_depth),
                F.slice(segments, 1, path_depth),
            ),
        ),
    )

    url = F.col("capture.url")
    join_key = F.struct(
        F.col(url_col).alias("url"), F.col(time_col).cast("timestamp").alias("at")
    )
    rows = captures.select(F.struct("*").alias("row"), join_key.alias("capture"))
    lookup_keys = (
        rows.select(
            "capture",
            _host_labels(url).alias("labels"),
            _path_segments(url).alias("segments"),
        )
        .select(
            "capture", F.when(F.size(labels) > 0, F.flatten(scopes)).alias("scopes")
        )
        .select("capture", "capture.at", F.explode_outer("scopes").alias("scope"))
    )
    is_blocked = F.col("action") == "block"
    pattern = F.col("scope").alias("pattern")
    verdict = F.struct(
        is_blocked.alias("blocked"), "action", "list_name", pattern, "valid_from"
    )
    best_match = F.min(
        F.struct(-labels, -segments, ~is_blocked, verdict.alias("verdict"))
    )
    verdicts = (
        _join_active_entries(lookup_keys, intervals)
        .groupBy("capture")
        .agg(best_match.verdict.alias("verdict"))
    )
    verdict_type = verdicts.schema["verdict"].dataType.simpleString()
    default_verdict = F.struct(F.lit(False), *[F.lit(None)] * 4).cast(verdict_type)
    output_row = F.col("row").withField(
        f"`{output_col}`", F.coalesce("verdict", default_verdict)
    )
    return (
        rows.join(lookup_table(verdicts), "capture", "left")
        .select(output_row.alias("row"))
        .select("row.*")
    )
