"""Read and write CSV files with a header so that all values round-trip losslessly."""

from __future__ import annotations

import re
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType, StructField, StructType

from carekin.sources.schemas import SourceError

# RFC 4180: embedded quotes are escaped by doubling, and whitespace is part of the value.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Matches the trailing identifier of a path, before an optional ".csv" extension.
_TABLE_NAME = re.compile(r"([A-Za-z0-9_]+)(\.csv)?\Z")


def table_name_from_path(path: str) -> str:
    """Return the path's trailing identifier, or the path unchanged if it has none.

    For example, ``data/lab.csv`` and ``2024-lab`` both return ``lab``.
    """
    match = _TABLE_NAME.search(path)
    return match.group(1) if match else path


def write_csv(df: DataFrame, path: str) -> None:
    """Write CSV with nulls as empty fields and empty strings quoted, as SQL databases do."""
    df.write.options(**_CSV_OPTIONS).csv(path)


def read_csv(
    spark: SparkSession,
    path: str,
    schema: StructType | None = None,
    multiline: bool = True,
) -> DataFrame:
    """Read CSV files with column names from the header and types from ``schema`` (default string).

    In multiline mode each file is read by a single task. Pass ``multiline=False`` for large
    files without embedded line breaks so that Spark can split them.
    """
    # Only an unquoted empty field should be null. Spark also reads any string equal to nullValue
    # as null, so set it to a random sentinel that won't occur in the data.
    options = {**_CSV_OPTIONS, "multiLine": multiline, "nullValue": uuid.uuid4().hex}
    header = spark.read.options(**options).csv(path).columns
    types = {field.name.lower(): field.dataType for field in schema or []}
    missing = sorted(set(types) - {name.lower() for name in header})
    if missing:
        raise SourceError(f"{path}: the header lacks {', '.join(missing)}")
    read_schema = StructType(
        [StructField(n, types.get(n.lower(), StringType())) for n in header]
    )
    return spark.read.options(**options, enforceSchema=False, mode="FAILFAST").csv(
        path, read_schema
    )


def register_csv(
    spark: SparkSession,
    path: str,
    name: str | None = None,
    schema: StructType | None = None,
) -> str:
    """Register CSV files as a temp view and return its name, derived from the path by default."""
    name = name or table_name_from_path(path)
    read_csv(spark, path, schema).createOrReplaceTempView(quote_identifier(name))
    return name


def quote_identifier(name: str) -> str:
    """Quote ``name`` as a Spark SQL identifier, escaping any backticks."""
    return "`" + name.replace("`", "``") + "`"
