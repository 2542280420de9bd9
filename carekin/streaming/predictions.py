"""Streaming evaluation of model predictions while scoring is still in progress."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from carekin.operators import roc
from carekin.sources.keyed_table import KeyedTable
from carekin.sources.outputs import Output
from carekin.streaming.arrivals import Arrivals

QUANTILES = 1_000
_SKETCH_ACCURACY = 10_000


def track_auc(
    spark: SparkSession, arrivals: Arrivals, output: str | None = None
) -> DataFrame:
    """Maintain exact line counts and an approximate AUC (within about 0.002) for each run.

    The state per run is one quantile sketch per label, so it stays small regardless of the number
    of lines or distinct scores. The AUC is computed from the two labels' quantiles, which, unlike
    fixed-width bins, stay accurate when scores are concentrated in a narrow range.
    """
    schema = "run_name STRING, positives BIGINT, negatives BIGINT, skipped BIGINT, auc DOUBLE"
    table = KeyedTable(Output(spark, output), schema, ["run_name"])
    percentiles = ", ".join(f"{(n + 0.5) / QUANTILES}D" for n in range(QUANTILES))
    sketch_exprs = (
        f"""percentile_approx(if(label = {label}, score, NULL), array({percentiles}), {_SKETCH_ACCURACY})
            AS quantiles_{label}"""
        for label in (0, 1)
    )
    predictions = roc.parse_lines(arrivals.stream(spark, "prediction_line"))
    run_stats = predictions.groupBy("run_name").agg(
        expr("count(if(label = 1, score, NULL)) AS positives"),
        expr("count(if(label = 0, score, NULL)) AS negatives"),
        expr("count_if(score IS NULL) AS skipped"),
        *map(expr, sketch_exprs),
    )

    def add_auc(batch: DataFrame) -> DataFrame:
        by_label = batch.selectExpr(
            "run_name", "stack(2, 0, quantiles_0, 1, quantiles_1) AS (label, scores)"
        )
        scores = by_label.selectExpr("run_name", "label", "explode(scores) AS score")
        auc_by_run = roc.area(
            roc.thresholds(scores, ["run_name"], few_scores=True), ["run_name"]
        )
        return batch.join(auc_by_run.select("run_name", "auc"), "run_name", "left")

    arrivals.upsert_batches(run_stats, table, add_auc)
    return table.read()
