"""Repair conversations to at most one system turn followed by alternating user and assistant turns.

The input has ``conv_id``, ``turn``, ``role`` and ``text``; other columns are never read. Rows in a
conversation are ordered by turn (nulls first), then by role and text. Rows with a null id form one
conversation, and a null role or text is treated as empty. Roles are identified by their first
letter. Empty input produces an empty result.

Each row is flagged with the first **defect** that applies: *blank* if it contains only whitespace,
*duplicate* if an earlier row has the same role and text (including exact duplicate rows), and
*truncated* if it doesn't end in one of ``.!?``. Blank and duplicate rows are always deleted. The
minimum-cost repair under ``audits.COSTS`` is chosen, with ties broken alphabetically by the
initials of its edits.

Conversations larger than ``CHUNK_BYTES`` are split at row boundaries into **chunks**, identified by
the ``piece`` column. Tasks compute the cheapest state transitions through each chunk, and the same
search then runs over those small summaries. The result is identical to repairing the conversation
as a whole, but no task holds more than one chunk of it.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    expr,
    lag,
    lead,
    lit,
    lower,
    monotonically_increasing_id,
    row_number,
    sha2,
    struct,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from carekin.llm.kernels import audits
from carekin.operators.frames import union_all
from carekin.operators.joins import salted_summary_join, lookup_join
from carekin.operators.ranking import with_running_totals
from carekin.sources.scratch import materialize

CHUNK_BYTES = 2 << 20
# Per-row size added to the text length. This also caps the number of rows in a chunk.
ROW_OVERHEAD_BYTES = 256
METRIC_COLUMNS = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]

_ROW_SIZE_EXPR = f"{ROW_OVERHEAD_BYTES}L + octet_length(role) + octet_length(text)"
_CHUNK_KEY = ["conversation", "piece"]
_REPAIR_SCHEMA = (
    "cost BIGINT, audit STRING, sources ARRAY<STRUCT<row: INT, role: STRING>>"
)
_TRANSITIONS_SCHEMA = (
    "ARRAY<STRUCT<entry: INT, end: INT, cost: BIGINT, rank: INT, turns: BIGINT>>"
)
_STATE_PATH_SCHEMA = "ARRAY<STRUCT<entry: INT, end: INT, first_turn: BIGINT>>"


def repair_turns(conversations: DataFrame) -> DataFrame:
    """Return the repaired ``(conv_id, turn, role, text, edit)`` rows, with turns numbered from 0.

    ``edit`` is 'keep', 'rerole' or 'insert'. Inserted turns have empty text.
    """
    turns = repair_chunks(conversations).selectExpr(
        "conv_id", "first_turn", "posexplode(turns)"
    )
    return turns.selectExpr("conv_id", "first_turn + pos AS turn", "col.*")


def build_repair_report(conversations: DataFrame) -> DataFrame:
    """Return one row per conversation with ``METRIC_COLUMNS``, ``audit`` and ``repaired_sha256``.

    ``gaps`` counts the missing turn numbers, and is null if the count overflows 64 bits.
    ``illegal`` counts invalid role transitions between adjacent rows. The digest covers the
    repaired turns formatted as ``role:text`` lines. SHA-256 can't be parallelised, so the chunks of
    a long conversation are streamed through a single task; ``repair_turns`` avoids this step.
    """
    transcript_expr = (
        "array_join(transform(turns, t -> concat(t.role, ':', t.text)), '\n')"
    )
    chunks = repair_chunks(conversations)
    chunks = chunks.withColumn("transcript", expr(f"binary({transcript_expr})")).drop(
        "turns"
    )
    unsplit_df = chunks.where("NOT is_cut").withColumn(
        "transcript", sha2("transcript", 256)
    )
    split_df = (
        chunks.where("is_cut")
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", "piece")
    )
    merged_df = split_df.mapInArrow(
        partial(audits.join_pieces, counts=METRIC_COLUMNS), split_df.schema.toNullable()
    )
    report = unsplit_df.union(
        merged_df.withColumn("transcript", lower(F.hex("transcript")))
    )
    report = report.withColumn("gaps", col("gaps").try_cast("bigint"))
    return report.selectExpr(
        "conv_id", *METRIC_COLUMNS, "audit", "transcript AS repaired_sha256"
    )


def repair_chunks(conversations: DataFrame) -> DataFrame:
    """Return ``METRIC_COLUMNS``, ``audit`` and ``turns`` for each ``(conv_id, piece)`` chunk."""
    df = conversations.selectExpr(
        "struct(conv_id) AS conversation",
        "bigint(turn) AS turn",
        *(f"coalesce({name}, '') AS {name}" for name in ("role", "text")),
    )
    sizes = df.groupBy("conversation").agg(expr(f"sum({_ROW_SIZE_EXPR}) AS bytes"))
    oversized_ids = materialize(
        sizes.where(f"bytes > {CHUNK_BYTES}").select("conversation")
    )
    chunk_dfs = [
        _build_single_chunks(
            lookup_join(df, oversized_ids, "conversation", "left_anti")
        )
    ]
    if not oversized_ids.isEmpty():
        chunk_dfs.append(
            _split_into_chunks(
                lookup_join(df, oversized_ids, "conversation", "left_semi")
            )
        )
    return _apply_repairs(union_all(chunk_dfs))


def _build_single_chunks(df: DataFrame) -> DataFrame:
    """Build one chunk per conversation, using a single shuffle."""
    dedup_window = Window.partitionBy("conversation", "role", "text").orderBy("turn")
    df = df.repartition("conversation").withColumn(
        "seen", row_number().over(dedup_window) > 1
    )
    return _collect_chunk_rows(df.selectExpr("*", "0L AS piece")).selectExpr(
        "*",
        f"{audits.EMPTY} AS entry",
        f"{audits.CLOSED} AS end",
        "0L AS first_turn",
        "bigint(NULL) AS turn_before",
        "string(NULL) AS initial_before",
        "false AS is_cut",
    )


def _split_into_chunks(df: DataFrame) -> DataFrame:
    """Split long conversations into chunks with cross-chunk duplicate flags and boundary states."""
    df = materialize(df.withColumn("row", monotonically_increasing_id()))
    sort_columns = ["turn", "role", "text", "row"]
    offsets_df = with_running_totals(
        df, ["conversation"], sort_columns, {"bytes": _ROW_SIZE_EXPR}
    ).selectExpr(
        *df.columns,
        f"bytes - ({_ROW_SIZE_EXPR}) AS place",
        "sha2(concat(sha2(role, 256), text), 256) AS content",
    )
    offsets_df = materialize(offsets_df).withColumn(
        "content", struct("conversation", "content")
    )
    content_counts = offsets_df.groupBy("content").agg(
        expr("count(*) count"), expr("min(place) first")
    )
    flagged_df = salted_summary_join(
        offsets_df, materialize(content_counts.where("count > 1")), "content", "left"
    )
    chunk_exprs = (
        f"place DIV {CHUNK_BYTES} AS piece",
        "nvl(place > first, false) AS seen",
    )
    chunks = materialize(_collect_chunk_rows(flagged_df.selectExpr("*", *chunk_exprs)))
    return chunks.join(_resolve_boundary_states(chunks), _CHUNK_KEY).withColumn(
        "is_cut", lit(True)
    )


def _collect_chunk_rows(df: DataFrame) -> DataFrame:
    """Aggregate each chunk into sorted ``rows`` and a ``shape`` string of one letter per row."""
    role_code = "if(left(role, 1) IN ('s', 'u', 'a'), left(role, 1), 'x')"
    row_code = rf"""
        CASE WHEN text NOT RLIKE '\\S' THEN '{audits.BLANK}'
             WHEN seen THEN '{audits.DUPLICATE}'
             WHEN text RLIKE '(?s)\\A.*[.!?]\\s*+\\z' THEN {role_code}
             ELSE upper({role_code}) END
    """
    sorted_rows = f"sort_array(collect_list(struct(turn, role, text, seen, {row_code} AS letter)))"
    return (
        df.groupBy(*_CHUNK_KEY)
        .agg(expr(sorted_rows).alias("rows"))
        .selectExpr(
            "*",
            "array_join(rows.letter, '') AS shape",
            "element_at(rows, -1).turn AS last_turn",
            "left(element_at(rows, -1).role, 1) AS last_initial",
        )
    )


def _resolve_boundary_states(chunks: DataFrame) -> DataFrame:
    """Return each chunk's preceding turn and role initial, and its optimal entry and end states."""
    chunk_window = Window.partitionBy("conversation").orderBy("piece")
    summaries = chunks.select(
        *_CHUNK_KEY,
        lag("last_turn").over(chunk_window).alias("turn_before"),
        lag("last_initial").over(chunk_window).alias("initial_before"),
        lead("piece").over(chunk_window).isNull().alias("is_last"),
    )
    transitions = _map_distinct_rows(
        audits.routes, _TRANSITIONS_SCHEMA, "shape", "is_last"
    ).alias("routes")
    summaries = summaries.join(chunks, _CHUNK_KEY).select(
        *summaries.columns, transitions
    )
    sorted_chunks = expr(
        "sort_array(collect_list(struct(piece, turn_before, initial_before, routes)))"
    )
    summaries = summaries.groupBy("conversation").agg(sorted_chunks.alias("pieces"))
    state_path = _map_distinct_rows(
        audits.itinerary, _STATE_PATH_SCHEMA, "pieces.routes"
    ).alias("chosen")
    chunk_states = summaries.select("*", state_path).selectExpr(
        "*", "explode(arrays_zip(pieces, chosen)) leg"
    )
    return chunk_states.select("conversation", "leg.pieces.*", "leg.chosen.*").drop(
        "routes"
    )


def _apply_repairs(chunks: DataFrame) -> DataFrame:
    repair = _map_distinct_rows(audits.repair, _REPAIR_SCHEMA, "shape", "entry", "end")
    previous_turn = "nvl(cast(turn_before AS DECIMAL(20)), cast(array_min(rows.turn) AS DECIMAL(20)) - 1)"
    distinct_turn_count = "size(array_except(rows.turn, array(turn_before, NULL)))"
    role_pair = (
        "concat(if(n = 0, initial_before, left(rows[n - 1].role, 1)), left(r.role, 1))"
    )
    repaired_turn = """
        struct(nvl(s.role, get(rows, s.row).role) AS role, nvl(get(rows, s.row).text, '') AS text,
               CASE WHEN s.row IS NULL THEN 'insert' WHEN s.role IS NULL THEN 'keep'
                    ELSE 'rerole' END AS edit)
    """
    defect_patterns = {
        "blank": audits.BLANK,
        "duplicate": audits.DUPLICATE,
        "truncated": "[A-Z]",
    }
    return chunks.withColumn("repair", repair).selectExpr(
        "conversation.conv_id",
        *("piece", "is_cut", f"end = {audits.CLOSED} AS is_last", "first_turn"),
        f"nvl(last_turn - {previous_turn} - {distinct_turn_count}, 0) AS gaps",
        *(
            f"bigint(regexp_count(shape, '{pattern}')) AS {name}"
            for name, pattern in defect_patterns.items()
        ),
        f"bigint(size(filter(rows, (r, n) -> {role_pair} NOT IN ('su', 'ua', 'au')))) AS illegal",
        "repair.cost",
        "repair.audit",
        f"transform(repair.sources, s -> {repaired_turn}) AS turns",
    )


def _map_distinct_rows(func: Callable, kind: str, *columns: str) -> Column:
    """Apply ``func`` as an Arrow UDF with DDL return type ``kind``.

    Most conversations share a few shapes, so each distinct input is evaluated once per batch.
    """
    result_type = to_arrow_type(DataType.fromDDL(kind))

    def map_batch(*arrays: pa.Array) -> pa.Array:
        rows = list(zip(*(column.to_pylist() for column in arrays)))
        keys = list(map(repr, rows))
        results = pa.array(
            [func(*row) for row in dict(zip(keys, rows)).values()], result_type
        )
        return results.take(pa.array(keys).dictionary_encode().indices)

    return arrow_udf(map_batch, kind)(*columns)
