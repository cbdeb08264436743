"""Data quality checks on raw exchange responses and landed payloads, before type casting."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickloom.functions import strict_json as json
from tickloom.functions.evaluation import let, evaluate_once
from tickloom.functions.times import HOUR, parse_iso_sql, utc_date, window_start
from tickloom.models.messages import parse_lines, unwrap_responses
from tickloom.models.staging import IS_COMPLETE, stage
from tickloom.models.ticker import TICKER_FIELDS, TICKER_TEMPLATE, ticker_schema
from tickloom.sources.table import Layout

REJECTED_LINES = Layout(
    name="rejected_lines",
    schema="""
        file_path string, line_no bigint, reason string, line string, flushed_at timestamp,
        flush_date date""",
    key=("file_path", "line_no"),
    time="flushed_at",
    cluster_by=("reason",),
    partition_by="flush_date",
)

_REJECTION_REASON = rf"""
    CASE WHEN line RLIKE r'^[ \t]*+\z' THEN 'BLANK'
         WHEN message IS NULL THEN 'MALFORMED'
         WHEN message.pair IS NULL THEN 'NO_PAIR'
         WHEN message.data IS NULL THEN 'NO_DATA'
         WHEN message.ingestion_time IS NULL THEN 'NO_TIME'
         WHEN {parse_iso_sql("message.ingestion_time")} IS NULL THEN 'BAD_TIME' END"""


def outcomes_per_hour(responses: DataFrame) -> DataFrame:
    """Count polls per hour by outcome: published, or the reason they were skipped."""
    hour = window_start("received_at", HOUR).alias("hour_start")
    total_polls = F.sum("polls").over(Window.partitionBy("hour_start"))
    return (
        unwrap_responses(responses)
        .groupBy(hour, "outcome")
        .agg(F.count("*").alias("polls"), F.count_distinct("pair").alias("pair_count"))
        .withColumn("share", F.col("polls") / total_polls)
    )


def rejected_lines(lines: DataFrame) -> DataFrame:
    """Return the landed lines rejected before staging, each with the first matching ``reason``."""
    return (
        parse_lines(lines)
        .withColumns(
            {"reason": F.expr(_REJECTION_REASON), "flush_date": utc_date("flushed_at")}
        )
        .filter("reason IS NOT NULL")
        .drop("message")
    )


def cast_failures(bronze: DataFrame) -> DataFrame:
    """Count readable, unreadable and missing raw values for each staging column.

    A value is unreadable if it is a scalar that would fail a strict cast. Only tickers with a null
    after staging are reparsed to distinguish unreadable from missing values. Rows with identical
    cast results are aggregated before the results are exploded into one row per column.
    """
    column_names = [field.column for field in TICKER_FIELDS]
    cast_checks_sql = ", ".join(
        f"""CASE WHEN {field.column} IS NOT NULL THEN true
                 WHEN {json.is_scalar(field.text("marked", member_prefix=" "))} THEN false END"""
        for field in TICKER_FIELDS
    )
    marked = json.parse_object(
        json.mark_strings("data"), ticker_schema(member_prefix=" ")
    )
    has_nulls = F.expr(" OR ".join(f"{name} IS NULL" for name in column_names))
    cast_results = F.when(
        has_nulls, F.expr(let("marked", marked, f"array({cast_checks_sql})"))
    )
    results_by_column = F.map_from_arrays(
        F.lit(column_names), F.coalesce("flaws", F.lit([True] * len(column_names)))
    )
    counts = (
        stage(bronze, "data")
        .groupBy(cast_results.alias("flaws"))
        .agg(F.count("*").alias("tickers"), F.min("ingested_at").alias("first_seen"))
        .select(
            F.explode(results_by_column).alias("column_name", "is_readable"),
            "tickers",
            "first_seen",
        )
    )
    all_columns = bronze.sparkSession.tvf.explode(F.lit(column_names)).toDF(
        "column_name"
    )
    return (
        counts.unionByName(
            all_columns.withColumn("tickers", F.lit(0)), allowMissingColumns=True
        )
        .groupBy("column_name")
        .agg(
            F.expr("sum(if(is_readable, tickers, 0)) AS readable"),
            F.expr("sum(if(NOT is_readable, tickers, 0)) AS unreadable"),
            F.expr("sum(if(is_readable IS NULL, tickers, 0)) AS missing"),
            F.expr("min(if(NOT is_readable, first_seen, NULL)) AS first_unreadable_at"),
        )
    )


def member_shapes(bronze: DataFrame) -> DataFrame:
    """Profile the ticker objects per day: member names, JSON types and array lengths.

    Tickers that match the standard template share a schema, so they are replaced with the template
    and aggregated before parsing.
    """
    template_if_matched = F.when(
        F.expr(json.matches_template("data", TICKER_TEMPLATE)), TICKER_TEMPLATE
    )
    members_sql = json.parse_object(json.mark_strings("data"), "map<string, string>")
    # Emit an extra row with a null name per object to count each day's objects in the same pass.
    names_sql = "array_append(array_distinct(map_keys(members)), NULL)"
    daily_total_sql = (
        "sum(if(name IS NULL, row_count, 0)) OVER (PARTITION BY event_date)"
    )
    return (
        bronze.filter("ingestion_time IS NOT NULL")
        .withColumn("data", template_if_matched.otherwise(F.col("data")))
        .groupBy(utc_date("ingestion_time").alias("event_date"), "data")
        .count()
        .selectExpr("*", f"{evaluate_once(members_sql)} AS members")
        .selectExpr("*", f"explode({names_sql}) AS name")
        .selectExpr("*", "try_element_at(members, name) AS value")
        .selectExpr("*", f"{json.kind('value')} AS json_kind")
        .selectExpr(
            "*", "if(json_kind = 'array', json_array_length(value), NULL) AS length"
        )
        .groupBy("event_date", "name", "json_kind")
        .agg(
            F.sum("count").alias("row_count"),
            F.min("length").alias("min_length"),
            F.max("length").alias("max_length"),
        )
        .selectExpr(
            "event_date",
            f"{json.unmark_string('name')} AS member_name",
            "json_kind",
            "row_count",
            f"row_count / {daily_total_sql} AS share",
            "min_length",
            "max_length",
        )
        .filter("member_name IS NOT NULL")
    )


def repeated_deliveries(bronze: DataFrame) -> DataFrame:
    """Find duplicate ``(pair, ingestion_time)`` keys and flag those with conflicting payloads."""
    return (
        bronze.filter(IS_COMPLETE)
        .groupBy("pair", "ingestion_time")
        .agg(F.count("*").alias("copies"), F.count_distinct("data").alias("variants"))
        .filter("copies > 1")
        .selectExpr("*", "variants > 1 AS is_conflict")
    )
