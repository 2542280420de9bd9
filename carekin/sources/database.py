"""Parallel reads from a SQL database over JDBC."""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Iterable, Sequence
from dataclasses import dataclass, field
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

SETTINGS_PREFIX = "spark.carekin.database."
DEFAULT_NUM_RANGES = 10
# Without a fetch size PostgreSQL sends a whole range to the task at once.
FETCH_SIZE = 10_000
HISTOGRAM_BINS = 4_096
# Allowed error in a split point's position, as a fraction of the rows in one range.
SPLIT_TOLERANCE = 0.05


class _HistogramBin(NamedTuple):
    """The minimum key, maximum key and row count of a contiguous key range."""

    low: int
    high: int
    rows: int = 0


@dataclass(frozen=True)
class Database:
    """JDBC connection URL and credentials, all excluded from ``repr``.

    Spark redacts ``url`` and ``password`` options in plans, and password settings in its logs.
    """

    url: str = field(repr=False)
    user: str | None = field(default=None, repr=False)
    password: str | None = field(default=None, repr=False)

    @classmethod
    def from_settings(
        cls, spark: SparkSession, prefix: str = SETTINGS_PREFIX
    ) -> Database:
        """Read ``url``, ``user`` and ``password`` from the Spark config under ``prefix``."""
        conf = {
            name: spark.conf.get(prefix + name, None)
            for name in ("url", "user", "password")
        }
        if not conf["url"]:
            raise ValueError(f"set {prefix}url to the database's JDBC address")
        return cls(**conf)

    @property
    def properties(self) -> dict[str, str]:
        options = {
            "user": self.user,
            "password": self.password,
            "fetchsize": str(FETCH_SIZE),
        }
        return {name: value for name, value in options.items() if value is not None}

    def key_bounds(
        self, spark: SparkSession, table: str, key: str
    ) -> tuple[int | None, int | None]:
        """Query the database for the min and max key; both are None for an empty table."""
        query = f"(SELECT MIN({key}) AS least_key, MAX({key}) AS greatest_key FROM {table}) bounds"
        return tuple(
            spark.read.jdbc(self.url, query, properties=self.properties).first()
        )

    def key_quantiles(
        self,
        spark: SparkSession,
        table: str,
        key: str,
        num_ranges: int,
        bounds: tuple | None = None,
    ) -> list[int]:
        """Return ascending split points that divide ``table`` into ranges of similar row count.

        If ``bounds`` is given, only keys within it are considered. The database computes an
        equal-width histogram in one pass. With skewed keys a split point can fall in an oversized
        bin, and only those bins are recounted at a finer resolution.
        """
        low, high = bounds or self.key_bounds(spark, table, key)
        if num_ranges < 2 or low is None or isinstance(low, str):
            return []
        bins, bins_to_refine = [], {_HistogramBin(int(low), int(high))}
        while bins_to_refine:
            bins = sorted(
                {*bins} - bins_to_refine
                | self._histogram(spark, table, key, bins_to_refine)
            )
            cum_rows = list(accumulate(b.rows for b in bins))
            split_bins = {
                bins[bisect_right(cum_rows, cum_rows[-1] * n // num_ranges)]
                for n in range(1, num_ranges)
            }
            max_bin_rows = SPLIT_TOLERANCE * cum_rows[-1] / num_ranges
            bins_to_refine = {
                b for b in split_bins if b.rows > max_bin_rows and b.low < b.high
            }
        return sorted(b.low for b in split_bins)

    def _histogram(
        self,
        spark: SparkSession,
        table: str,
        key: str,
        key_ranges: Iterable[_HistogramBin],
    ) -> set[_HistogramBin]:
        """Count rows in equal-width bins, offsetting keys by the range midpoint to avoid overflow."""
        subqueries = (
            f"""SELECT MIN(id) AS low_id, MAX(id) AS high_id, SUM(CAST(1 AS BIGINT)) AS id_count
                FROM (SELECT {key} AS id,
                             FLOOR(({key} - ({(low + high + 1) // 2}))
                                   / {(high - low) // HISTOGRAM_BINS + 1}) AS bin_no
                      FROM {table} WHERE {key} BETWEEN {low} AND {high}) binned
                GROUP BY bin_no"""
            for low, high, _ in key_ranges
        )
        query = f"({' UNION ALL '.join(subqueries)}) bins"
        rows = spark.read.jdbc(self.url, query, properties=self.properties).collect()
        return {_HistogramBin(*map(int, row)) for row in rows}

    def read(
        self, spark: SparkSession, table: str, key: str, splits: Sequence[int]
    ) -> DataFrame:
        """Read ``table`` with one partition per key range.

        Each of the ascending ``splits`` is the inclusive lower bound of a range. The outer ranges
        are unbounded and the first includes null keys, so every row is read exactly once.
        """
        if not splits:
            return spark.read.jdbc(self.url, table, properties=self.properties)
        predicates = [
            f"{key} < {splits[0]} OR {key} IS NULL",
            *(
                f"{key} >= {low} AND {key} < {high}"
                for low, high in zip(splits, splits[1:])
            ),
            f"{key} >= {splits[-1]}",
        ]
        return spark.read.jdbc(
            self.url, table, predicates=predicates, properties=self.properties
        )


def equal_width_ranges(max_key: int | None, num_ranges: int) -> list[tuple[int, int]]:
    """Split the keys from 0 to ``max_key`` into equal-width ranges with inclusive bounds."""
    num_keys = max((max_key or 0) + 1, 1)
    return [
        (j * num_keys // num_ranges, (j + 1) * num_keys // num_ranges - 1)
        for j in range(num_ranges)
    ]
