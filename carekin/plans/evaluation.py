"""Jobs that evaluate scoring runs from their saved ``(label,score)`` lines.

``lines`` is either a DataFrame with ``run_name`` and ``line_text`` columns or a path to text files
containing one run each. It defaults to the source's ``prediction_line`` table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from carekin.operators import roc
from carekin.plans.inputs import Inputs
from carekin.sources.outputs import Output
from carekin.sources.tables import Source
from carekin.sources.text_files import read_prediction_lines

Lines = DataFrame | str | None
RUN = ["run_name"]


def prediction_lines_parse(
    spark: SparkSession,
    source: Source | None = None,
    lines: Lines = None,
    output: str | None = None,
) -> DataFrame:
    """Parse all lines, write the valid pairs, and quarantine the rest with a rejection reason."""
    parsed = _load_parsed_lines(spark, source, lines)
    with Output(spark, output).publish() as version:
        version.write(
            "pairs", parsed.filter("status = 'ok'").drop("line_text", "status")
        )
        version.write(
            "quarantine", parsed.filter("status != 'ok'").drop("label", "score")
        )
    return parsed.drop("line_text")


def prediction_file_roc(
    spark: SparkSession,
    source: Source | None = None,
    lines: Lines = None,
    output: str | None = None,
) -> DataFrame:
    """Write each run's ROC curve for plotting: the origin plus one point per distinct score."""
    thresholds = roc.thresholds(_load_parsed_lines(spark, source, lines), RUN)
    return Output(spark, output).save("roc_points", roc.curve(thresholds, RUN))


def prediction_file_auc(
    spark: SparkSession, source: Source | None = None, lines: Lines = None
) -> DataFrame:
    """Compute each run's ROC AUC, with counts of positive, negative and skipped lines."""
    thresholds = roc.thresholds(_load_parsed_lines(spark, source, lines), RUN)
    return roc.area(thresholds, RUN).select(
        *RUN, "positives", "negatives", "skipped", "auc"
    )


def prediction_auc_interval(
    spark: SparkSession,
    source: Source | None = None,
    lines: Lines = None,
    level: float = 0.95,
    seed: int = 0,
) -> DataFrame:
    """Compute the AUC and a bootstrap confidence interval for each run that has both labels."""
    thresholds = roc.thresholds(_load_parsed_lines(spark, source, lines), RUN)
    return roc.area_interval(thresholds, RUN, level, seed=seed)


def prediction_operating_point(
    spark: SparkSession, source: Source | None = None, lines: Lines = None
) -> DataFrame:
    """Return each run's best threshold (Youden's index), confusion matrix and average precision."""
    return roc.best_cut_off(
        roc.thresholds(_load_parsed_lines(spark, source, lines), RUN), RUN
    )


def prediction_calibration(
    spark: SparkSession,
    source: Source | None = None,
    lines: Lines = None,
    bands: int = 10,
) -> DataFrame:
    """Compute each run's predicted and observed mortality rates in equal-width score bins."""
    # Compare against each bin edge: multiplying a score near an edge can round into the wrong bin.
    band_expr = " + ".join(
        ["0", *(f"int(score >= {i / bands}D)" for i in range(1, bands))]
    )
    valid_df = _load_parsed_lines(spark, source, lines).filter("status = 'ok'")
    return valid_df.groupBy(*RUN, expr(f"{band_expr} AS band")).agg(
        expr("count(*) AS line_count"),
        expr("avg(score) AS mean_score"),
        expr("avg(label) AS observed_rate"),
        expr("avg((score - label) * (score - label)) AS brier"),
    )


def _load_parsed_lines(
    spark: SparkSession, source: Source | None, lines: Lines
) -> DataFrame:
    if lines is None and source is None:
        raise ValueError("give the lines, or a source that holds prediction_line")
    if lines is None:
        lines = Inputs(spark, source)["prediction_line"]
    elif not isinstance(lines, DataFrame):
        lines = read_prediction_lines(spark, str(lines))
    return roc.parse_lines(lines)
