"""Read tables from plain-text SQL dumps in parallel, without executing any statements.

A table's rows lie between the lines ``COPY name (columns) FROM stdin;`` and ``\\.``. Data lines
don't identify their table, so all lines are first materialized with their position. The few marker
lines then determine each table's range of positions.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    get,
    lit,
    nullif,
    replace,
    size,
    split,
    transform,
    when,
)
from pyspark.sql.types import DateType, DecimalType, StringType, StructField

from carekin.sources.schemas import SourceError, schema_of
from carekin.sources.scratch import materialize

MAX_BLOCKS = 50_000
# Maps table names used in dumps to this library's names, where they differ.
TABLE_NAME_ALIASES = {"relationship": "relationship_type"}
# Escape sequences in PostgreSQL's text format; the escaped backslash is handled separately.
ESCAPES = {r"\t": "\t", r"\n": "\n", r"\r": "\r", r"\b": "\b", r"\f": "\f", r"\v": "\v"}
NULL, END = r"\N", "\\."

_COPY_HEADER_PATTERN = r"^COPY ([^\t]+?) \(([^\t]*)\) FROM stdin;$"
_POSITION_COLUMNS = ["piece", "split", "line"]


@dataclass(frozen=True)
class CopyBlock:
    """The table name, column names and raw data lines of one COPY block."""

    table: str
    columns: list[str]
    lines: DataFrame

    def rows(self) -> DataFrame:
        """Parse the block into the table's schema. Validates eagerly and raises on invalid data."""
        schema = schema_of(self.table)
        if missing := [name for name in schema.names if name not in self.columns]:
            raise SourceError(
                f"table {self.table}: the dump lacks {', '.join(missing)}"
            )
        fields_df = self.lines.select(split("value", "\t").alias("fields"))
        wrong_count = size("fields") != len(self.columns)
        errors = [when(wrong_count, f"a row doesn't have {len(self.columns)} fields")]
        values = []
        for field in schema:
            text = nullif(get("fields", self.columns.index(field.name)), lit(NULL))
            values.append(_strict_cast(text, field).alias(field.name))
            if not isinstance(field.dataType, StringType):
                error = f"a value of {field.name} is no {field.dataType.simpleString()}"
                errors.append(
                    when(text.isNotNull() & _strict_cast(text, field).isNull(), error)
                )
        if error := fields_df.agg(F.min(coalesce(*errors))).first()[0]:
            raise SourceError(f"table {self.table}: {error}")
        return fields_df.select(*values)


def read_dump(spark: SparkSession, path: str) -> list[CopyBlock]:
    """Read the COPY blocks from a dump file, or from a directory of part files in path order."""
    raw_df = spark.read.text(path, lineSep="\n", recursiveFileLookup=True)
    position = (
        "_metadata.file_path",
        "_metadata.file_block_start",
        "monotonically_increasing_id()",
    )
    lines = materialize(
        raw_df.selectExpr(*position, "value").toDF(*_POSITION_COLUMNS, "value")
    )
    is_header = col("value").startswith("COPY ") & col("value").rlike(
        _COPY_HEADER_PATTERN
    )
    markers = lines.filter(is_header | (col("value") == END)).orderBy(
        *_POSITION_COLUMNS
    )
    if len(markers := markers.take(2 * MAX_BLOCKS + 1)) > 2 * MAX_BLOCKS:
        raise SourceError(f"the dump {path} has more than {MAX_BLOCKS} blocks")

    blocks, header = [], None
    for marker in markers:
        if header and marker.value == END:
            blocks.append(_extract_block(lines, header, marker))
            header = None
        elif header and len(_parse_copy_header(header)) > 2:
            # Headers contain no tabs, so only rows of a single-column table can look like one.
            # In a wider table, a second header means the current block is unterminated.
            break
        elif marker.value != END:
            header = header or marker
    if header:
        raise SourceError(
            f"table {_parse_copy_header(header)[0]}: its block in {path} is unfinished"
        )
    return blocks


def _parse_copy_header(header: Row) -> list[str]:
    """Return the table name followed by its column names, without schema prefix or quotes."""
    table, columns = re.match(_COPY_HEADER_PATTERN, header.value).groups()
    return [
        name.strip(' "').lower()
        for name in (table.rpartition(".")[2], *columns.split(","))
    ]


def _extract_block(lines: DataFrame, header: Row, end: Row) -> CopyBlock:
    """Extract the lines between the ``header`` and ``end`` markers.

    Positions are compared column by column so that Parquet predicate pushdown skips other blocks.
    """
    after_header = lit(False)
    before_end = lit(False)
    for name in reversed(_POSITION_COLUMNS):
        after_header = (col(name) > header[name]) | (
            col(name) == header[name]
        ) & after_header
        before_end = (col(name) < end[name]) | (col(name) == end[name]) & before_end
    table, *columns = _parse_copy_header(header)
    return CopyBlock(
        TABLE_NAME_ALIASES.get(table, table),
        columns,
        lines.filter(after_header & before_end),
    )


def _strict_cast(text: Column, field: StructField) -> Column:
    """Cast to the field's type, or to null if inexact. A plain cast would round or coerce."""
    if isinstance(field.dataType, StringType):
        parts = transform(split(text, r"\\\\"), _unescape)
        return when(text.contains("\\"), array_join(parts, "\\")).otherwise(text)
    value = text.try_cast(field.dataType)
    if isinstance(field.dataType, DecimalType):
        return when(text.rlike(rf"^-?\d+(\.\d{{1,{field.dataType.scale}}}0*)?$"), value)
    return (
        when(value.cast("string") == text, value)
        if field.dataType == DateType()
        else value
    )


def _unescape(text: Column) -> Column:
    for escape, character in ESCAPES.items():
        text = replace(text, lit(escape), lit(character))
    return text
