"""Readers for plain-text study lists and scoring output."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, regexp_extract, replace, url_decode

_RUN_NAME_PATTERN = r"/([^/]+?)(\.[^./]*)?(/part-[^/]*)?$"


def read_study_list(spark: SparkSession, path: str) -> DataFrame:
    """Read one ``person_id`` per line. Blank lines become null; any other text fails the job."""
    entries_df = spark.read.text(path).selectExpr(r"btrim(value, ' \t') AS entry")
    return entries_df.selectExpr("""CASE WHEN entry != '' THEN coalesce(
               try_cast(entry AS BIGINT),
               raise_error(concat('study list entry is not a person id: ', entry))
           ) END AS person_id""")


def read_prediction_lines(
    spark: SparkSession, path: str, run_name: str | None = None
) -> DataFrame:
    """Read saved prediction lines as ``(run_name, line_text)``.

    If ``run_name`` is given, all files under ``path`` belong to that run. Otherwise each file, or
    folder of Spark part files, is a separate run named after it, without the extension.
    """
    if run_name is None:
        file_path = url_decode(replace("_metadata.file_path", lit("+"), lit("%2B")))
        run_col = regexp_extract(file_path, _RUN_NAME_PATTERN, 1)
    else:
        run_col = lit(run_name)
    return spark.read.text(path).select(
        run_col.alias("run_name"), col("value").alias("line_text")
    )
