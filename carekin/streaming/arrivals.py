"""Shared helpers for the streaming jobs: file stream sources and exactly-once table sinks.

A job's ``output`` folder holds both its result and its checkpoint, so restarting the job on the
same folder resumes it. No job sets a watermark, as late clinical records must never be dropped.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from carekin.operators.frames import union_all
from carekin.operators.patients import DOMAINS, normalize_records
from carekin.sources.keyed_table import KeyedTable
from carekin.sources.outputs import Output, Version
from carekin.sources.schemas import schema_of
from carekin.sources.scratch import materialize, scratch_scope


@dataclass(frozen=True)
class Arrivals:
    """A Parquet file stream over ``<folder>/<table>``, with its rate limit and trigger settings.

    By default a job processes all available files and returns. With an ``interval`` such as
    '1 minute', it keeps running on a processing-time trigger.
    """

    folder: str
    files_per_batch: int | None = None
    interval: str | None = None

    def stream(self, spark: SparkSession, table: str) -> DataFrame:
        reader = spark.readStream.schema(schema_of(table))
        if self.files_per_batch:
            reader = reader.option("maxFilesPerTrigger", self.files_per_batch)
        # By default Spark ignores files more than a week older than the newest file it has seen.
        return reader.option("maxFileAge", "36500d").parquet(f"{self.folder}/{table}")

    def records(self, spark: SparkSession) -> DataFrame:
        """Union the three clinical tables into one stream of normalized records."""
        return union_all(
            normalize_records(self.stream(spark, domain.table), domain)
            for domain in DOMAINS
        )

    def publish_batches(
        self,
        stream_df: DataFrame,
        output: Output,
        write_fn: Callable[[DataFrame, Version], None],
    ) -> None:
        """Publish one version of ``output`` per micro-batch using ``write_fn``, exactly once.

        On restart, Spark replays any batch it hadn't committed. Each version is labelled with its
        batch id, so the replay of an already published batch is detected and skipped.
        """

        def publish_batch(batch_df: DataFrame, batch_id: int) -> None:
            with scratch_scope(output.spark):
                # Materializing runs the stateful operators exactly once, even on a replay. Reading
                # back in the job's own session enables adaptive query execution, which streams lack.
                materialized_df = materialize(batch_df, output.spark)
                latest = next(output.history(), None)
                label = f"batch{batch_id}"
                if latest is None or latest.label != label:
                    with output.publish(label) as version:
                        write_fn(materialized_df, version)

        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        writer = (
            stream_df.writeStream.outputMode("update")
            .foreachBatch(publish_batch)
            .trigger(**trigger)
        )
        query = writer.option("checkpointLocation", f"{output.folder}/progress").start()
        try:
            query.awaitTermination()
        finally:
            query.stop()

    def upsert_batches(
        self,
        stream_df: DataFrame,
        table: KeyedTable,
        transform_fn: Callable[[DataFrame], DataFrame],
    ) -> None:
        """Apply ``transform_fn`` to each micro-batch and upsert it into ``table``, exactly once."""

        def upsert_batch(batch_df: DataFrame, version: Version) -> None:
            table.write_changes(version, transform_fn(batch_df))

        self.publish_batches(stream_df, table.output, upsert_batch)
