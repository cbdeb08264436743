"""Format conversations and build loss masks for training, using only Spark expressions."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from hashlib import sha256
from itertools import groupby
from operator import or_

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickloom.operators.lookup import lookup_table
from tickloom.session import checkpoint

_COUNT_COLUMNS = ("n_turns", "loss_chars", "formatted_chars")
_DIGEST_SOURCE_COLUMNS = {"turns_sha256": "transcript", "loss_sha256": "loss"}


def _escape_regex(text: str) -> str:
    """Return a Java regular expression that matches ``text`` literally."""
    return rf"\Q{text}\E"


@dataclass(frozen=True)
class ChatTemplate:
    """Message format: ``begin``, role, ``separator``, texts joined by ``joiner``, then ``end``.

    Within a role or text, these four delimiters and the ``reserved`` strings of other templates are
    escaped with a backslash after their first character, as in ``<\\/s>``. If backslashes are
    already there, one more is added so that escaping is reversible. All other text is unchanged.
    """

    begin: str = "<|im_start|>"
    separator: str = "<|im_sep|>"
    joiner: str = "<|im_more|>"
    end: str = "<|im_end|>"
    reserved: tuple[str, ...] = (
        "<|startoftext|>",
        "<|endoftext|>",
        "<s>",
        "</s>",
        "[INST]",
        "[/INST]",
    )
    trained_roles: tuple[str, ...] = ("assistant",)

    @property
    def controls(self) -> tuple[str, ...]:
        """All control strings that require escaping."""
        return self.begin, self.separator, self.joiner, self.end, *self.reserved

    def __post_init__(self) -> None:
        first_chars = {control[:1] for control in self.controls}
        for control in self.controls:
            if len(control) < 2 or "\\" in control or first_chars & set(control[1:]):
                raise ValueError(f"{control!r} can't be escaped reversibly")
            if sum(other.startswith(control) for other in self.controls) > 1:
                raise ValueError(f"{control!r} begins another control string")

    def _replaced(
        self, text: Column, quantifier: str, trailing_pattern: str, replacement: str
    ) -> Column:
        suffixes_by_prefix: dict[str, list[str]] = {}
        for control in self.controls:
            suffixes_by_prefix.setdefault(control[0], []).append(
                _escape_regex(control[1:])
            )
        prefix_pattern = "|".join(
            rf"{_escape_regex(prefix)}(?=\\{quantifier}+(?:{'|'.join(suffixes)}))"
            for prefix, suffixes in suffixes_by_prefix.items()
        )
        may_match = reduce(
            or_, (text.contains(prefix) for prefix in suffixes_by_prefix)
        )
        replaced = F.regexp_replace(
            text, f"({prefix_pattern}){trailing_pattern}", replacement
        )
        return F.when(may_match, replaced).otherwise(text)

    def escape(self, text: Column) -> Column:
        """Escape all control strings in the text."""
        return self._replaced(text, "*", "", r"$1\\")

    def unescape(self, text: Column) -> Column:
        """Reverse ``escape`` to restore the original text."""
        return self._replaced(text, "+", r"\\", "$1")


def _with_turn_positions(turns: DataFrame) -> DataFrame:
    """Add each turn's position in its conversation as ``place``, using a distributed sort.

    A conversation can span partitions. Each partition numbers its own rows, and only the
    per-partition counts are combined. ``source`` breaks ties between identical rows.
    """
    sorted_turns = turns.orderBy(
        "id", F.asc_nulls_last("turn"), "role", "text", "source"
    )
    index_cols = {
        "task": F.spark_partition_id(),
        "serial": F.monotonically_increasing_id(),
    }
    indexed = checkpoint(sorted_turns.withColumns(index_cols), release_shuffles=True)
    indexed = indexed.withColumn("stretch", F.struct("id", "task"))
    running_count = F.sum("turns").over(
        Window.partitionBy("stretch.id").orderBy("stretch.task")
    )
    offsets = (
        indexed.groupBy("stretch")
        .agg(F.count("*").alias("turns"), F.max("serial").alias("last"))
        .select("stretch", (running_count - 1 - F.col("last")).alias("shift"))
    )
    return indexed.join(lookup_table(offsets), "stretch").selectExpr(
        "*", "serial + shift AS place"
    )


def _split_conversations(turns: DataFrame, turns_per_part: int) -> DataFrame:
    """Split long conversations into numbered parts, and flag the rest as ``whole``.

    Marker rows with null text carry ``role_before`` and ``role_after`` from the adjacent parts.
    """
    turn_counts = turns.groupBy(F.col("id").alias("long_id")).count()
    long_ids = lookup_table(
        turn_counts.filter(F.col("count") > turns_per_part).drop("count")
    )
    null_role_exprs = "string(NULL) AS role_before", "string(NULL) AS role_after"
    unsplit_turns = turns.selectExpr(
        "*", "0L AS part", "true AS whole", *null_role_exprs
    )
    if long_ids.isEmpty():
        return unsplit_turns
    is_long = F.col("id").eqNullSafe(F.col("long_id"))
    split_turns = _with_turn_positions(
        turns.withColumn("source", F.spark_partition_id()).join(
            long_ids, is_long, "semi"
        )
    )
    split_turns = split_turns.selectExpr(
        "*", f"place div {turns_per_part} AS part", "false AS whole"
    )
    pos_in_part = F.col("place") % turns_per_part
    first_turns = split_turns.filter(pos_in_part == 0)
    last_turns = split_turns.filter(pos_in_part == turns_per_part - 1)
    result = unsplit_turns.join(long_ids, is_long, "anti")
    for df in (
        split_turns.select(*turns.columns, "part", "whole"),
        last_turns.selectExpr("id", "part + 1 AS part", "whole", "role AS role_before"),
        first_turns.selectExpr("id", "part - 1 AS part", "whole", "role AS role_after"),
    ):
        result = result.unionByName(df, allowMissingColumns=True)
    return result


def _escape_turn(turn: Column, template: ChatTemplate) -> Column:
    return F.struct(
        *(template.escape(turn[name]).alias(name) for name in ("role", "text"))
    )


def _merge_consecutive_turns(turns: Column) -> Column:
    """Merge consecutive turns with the same role into one message. Turns must be sorted."""

    def append_turn(messages: Column, turn: Column) -> Column:
        last = F.try_element_at(messages, F.lit(-1))
        extended = last.withField("texts", F.array_append(last.texts, turn.text))
        new_message = F.struct(
            turn.role.alias("role"), F.array(turn.text).alias("texts")
        )
        merged = F.array_append(F.slice(messages, 1, F.size(messages) - 1), extended)
        return F.when(last.role == turn.role, merged).otherwise(
            F.array_append(messages, new_message)
        )

    empty_messages = F.array().cast("array<struct<role string, texts array<string>>>")
    return F.aggregate(turns, empty_messages, append_turn)


def _build_segments(message: Column, template: ChatTemplate) -> Column:
    """Build one segment per message text, with its leading and trailing markup."""
    header = F.concat(F.lit(template.begin), message.role, F.lit(template.separator))
    return F.transform(
        message.texts,
        lambda text, index: F.struct(
            F.when(index == 0, header).otherwise(template.joiner).alias("before"),
            text.alias("text"),
            F.when(index == F.size(message.texts) - 1, template.end)
            .otherwise("")
            .alias("after"),
            message.role.isin(*template.trained_roles).alias("trained"),
        ),
    )


def _trim_boundary_markup(segments: Column, template: ChatTemplate) -> Column:
    """Remove the header or end marker where a message crosses a part boundary."""
    continues_previous = F.col("continued_role").isNotNull()
    continues_in_next = F.try_element_at("turns", F.lit(-1)).role == F.col("role_after")

    def trim_segment(segment: Column, index: Column) -> Column:
        prefix = F.when(continues_previous & (index == 0), template.joiner).otherwise(
            segment.before
        )
        suffix = F.when(
            continues_in_next & (index == F.size("turns") - 1), ""
        ).otherwise(segment.after)
        return segment.withField("before", prefix).withField("after", suffix)

    return F.transform(segments, trim_segment)


def _compute_loss_spans(segments: Column) -> Column:
    def add_segment(acc: Column, segment: Column) -> Column:
        start = acc.written + F.length(segment.before)
        end = start + F.length(segment.text)
        updated_spans = F.array_append(
            acc.spans, F.struct(start.alias("start"), end.alias("end"))
        )
        return F.struct(
            (end + F.length(segment.after)).alias("written"),
            F.when(segment.trained, updated_spans).otherwise(acc.spans).alias("spans"),
        )

    empty_spans = F.array().cast("array<struct<start int, end int>>").alias("spans")
    return F.aggregate(
        segments, F.struct(F.lit(0).alias("written"), empty_spans), add_segment
    ).spans


def format_chats(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    id_col: str = "conv_id",
    turn_col: str = "turn",
    role_col: str = "role",
    text_col: str = "text",
    turns_per_part: int = 512,
) -> DataFrame:
    """Return each conversation's id, ``formatted`` text and ``loss_spans`` for the trained roles.

    Spans are end-exclusive code point offsets. Consecutive turns with the same role are merged into
    one message, from which ``parse_turns`` can recover them. A null role or text is treated as
    empty. Null turn numbers sort last, ties are broken by role and then text, and duplicate rows
    are kept as separate turns. Rows with a null id form one conversation. Other columns are dropped.

    Each conversation produces one row, with ``part`` 0 and ``whole`` true, unless it has more than
    ``turns_per_part`` turns. It is then split into parts of that size, regardless of gaps or ties
    in the turn numbers. Concatenating the parts in order gives exactly the unsplit text. Spans are
    relative to the start of their part. ``continued_role`` is set if a part starts mid-message.
    """
    if turns_per_part < 1:
        raise ValueError("a part must hold at least one turn")
    normalized = turns.select(
        F.col(id_col).alias("id"),
        F.col(turn_col).alias("turn"),
        F.coalesce(role_col, F.lit("")).alias("role"),
        F.coalesce(text_col, F.lit("")).alias("text"),
    )
    turn_struct = F.when(
        F.isnotnull("text"), F.struct(F.isnull("turn"), "turn", "role", "text")
    )
    sorted_turns = F.sort_array(F.collect_list(turn_struct))
    adjacent_roles = (F.max(name).alias(name) for name in ("role_before", "role_after"))
    first_role = F.get("turns", 0).role
    messages = _merge_consecutive_turns(
        F.transform("turns", lambda turn: _escape_turn(turn, template))
    )
    segments = F.flatten(
        F.transform(messages, lambda message: _build_segments(message, template))
    )
    rendered = F.transform(
        "segments", lambda seg: F.concat(seg.before, seg.text, seg.after)
    )
    return (
        _split_conversations(normalized, turns_per_part)
        .groupBy("id", "part", "whole")
        .agg(sorted_turns.alias("turns"), *adjacent_roles)
        .filter(F.size("turns") > 0)
        .withColumn(
            "continued_role", F.when(first_role == F.col("role_before"), first_role)
        )
        .withColumn("segments", _trim_boundary_markup(segments, template))
        .select(
            F.col("id").alias(id_col),
            "part",
            "whole",
            F.array_join(rendered, "").alias("formatted"),
            _compute_loss_spans(F.col("segments")).alias("loss_spans"),
            "continued_role",
        )
    )


def parse_turns(
    formatted: Column,
    template: ChatTemplate = ChatTemplate(),
    continued_role: Column | None = None,
) -> Column:
    """Parse a formatted conversation or part into the ``role`` and ``text`` of each turn.

    Turns whose header is in an earlier part use ``continued_role``, or null if it is not given.
    """

    def parse_message(fields: Column) -> Column:
        role = template.unescape(F.substr(fields[0], F.lit(len(template.begin) + 1)))
        has_header = F.size(fields) > 1
        role = F.when(has_header, role).otherwise(continued_role)
        continuation = F.substr(fields[0], F.lit(len(template.joiner) + 1))
        return F.transform(
            F.split(
                F.when(has_header, fields[1]).otherwise(continuation),
                _escape_regex(template.joiner),
            ),
            lambda text: F.struct(
                role.alias("role"), template.unescape(text).alias("text")
            ),
        )

    messages = F.array_remove(F.split(formatted, _escape_regex(template.end)), "")
    message_fields = F.transform(
        messages, lambda message: F.split(message, _escape_regex(template.separator))
    )
    return F.flatten(F.transform(message_fields, parse_message))


def extract_loss_text(
    formatted: Column, spans: Column, template: ChatTemplate = ChatTemplate()
) -> Column:
    """Unescape the text in each loss span and concatenate it without a separator."""
    span_texts = F.transform(
        spans, lambda span: formatted.substr(span.start + 1, span.end - span.start)
    )
    return F.array_join(F.transform(span_texts, template.unescape), "")


def _stream_digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Incrementally compute counts and digests per conversation. Parts must arrive in order."""
    parts = (batch.slice(row, 1) for batch in batches for row in range(batch.num_rows))
    # Compare ids as strings so that NaN equals itself, as it does in Spark.
    for _, conv_parts in groupby(parts, lambda part: repr(part["id"][0].as_py())):
        counts, digests = dict.fromkeys(_COUNT_COLUMNS, 0), {
            name: sha256() for name in _DIGEST_SOURCE_COLUMNS
        }
        for part in conv_parts:
            for name in counts:
                counts[name] += part[name][0].as_py()
            for name, source_col in _DIGEST_SOURCE_COLUMNS.items():
                digests[name].update(part[source_col][0].as_buffer())
        values = counts | {name: digest.hexdigest() for name, digest in digests.items()}
        yield pa.record_batch(
            {"id": part["id"]} | {name: [values[name]] for name in values}
        )


def _digest_split_conversations(parts: DataFrame) -> DataFrame:
    """Hash split conversations by streaming parts from Spark's sort, which can spill to disk."""
    schema_df = parts.select(
        "id",
        *(F.lit(0).cast("long").alias(name) for name in _COUNT_COLUMNS),
        *(F.lit("").alias(name) for name in _DIGEST_SOURCE_COLUMNS),
    )
    return (
        parts.repartition("id")
        .sortWithinPartitions("id", "part")
        .mapInArrow(_stream_digests, schema_df.schema)
    )


def compute_chat_digests(
    chats: DataFrame, template: ChatTemplate = ChatTemplate(), id_col: str = "conv_id"
) -> DataFrame:
    """Compute counts and SHA-256 digests to audit ``format_chats`` output against its source.

    Each turn is hashed as role, newline, text, newline. Spark's ``sha2`` needs its entire input as
    one value, so split conversations are hashed incrementally in Python. The rest use ``sha2``.
    """
    formatted = F.col("formatted")
    lines = F.transform(
        "turns", lambda turn: F.concat_ws("\n", turn.role, turn.text, F.lit(""))
    )
    parsed_cols = {
        "turns": parse_turns(formatted, template, F.col("continued_role")),
        "loss": extract_loss_text(formatted, F.col("loss_spans"), template),
    }
    audit_cols = {
        "n_turns": F.size("turns").cast("long"),
        "transcript": F.array_join(lines, ""),
        "loss_chars": F.length("loss").cast("long"),
        "formatted_chars": F.length(formatted).cast("long"),
    }
    parts = (
        chats.withColumns(parsed_cols)
        .withColumns(audit_cols)
        .select(
            F.col(id_col).alias("id"),
            "part",
            "whole",
            *_COUNT_COLUMNS,
            *_DIGEST_SOURCE_COLUMNS.values(),
        )
    )
    digests = parts.filter("whole").select(
        "id",
        *_COUNT_COLUMNS,
        *(
            F.sha2(source_col, 256).alias(name)
            for name, source_col in _DIGEST_SOURCE_COLUMNS.items()
        ),
    )
    if not chats.filter("NOT whole").isEmpty():
        digests = digests.unionByName(
            _digest_split_conversations(parts.filter("NOT whole"))
        )
    columns = "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"
    return digests.select(F.col("id").alias(id_col), *columns)
