"""Incremental replicas of append-only database tables with monotonically increasing keys."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from carekin.sources.outputs import Output

_ROWS_TABLE = "rows"
_STATE_TABLE = "replica"


@dataclass(frozen=True)
class Replica:
    """A table replica. Each sync adds a version with the new rows, row count and high-water mark.

    The rows and the high-water mark are committed atomically, so an interrupted run can be retried.
    """

    output: Output

    @property
    def state(self) -> dict | None:
        """The ``rows`` count, ``schema`` and high-water ``mark`` (max key); None if not synced."""
        latest = next(self.output.history(), None)
        return (
            latest.read_facts(_STATE_TABLE)
            if latest and latest.has_facts(_STATE_TABLE)
            else None
        )

    def read(self) -> DataFrame:
        return self.output.read_appended(_ROWS_TABLE, self.state["schema"])

    def catch_up(
        self, key: str, fetch_fn: Callable[[int | None], DataFrame]
    ) -> DataFrame:
        """Append and return the rows that ``fetch_fn`` finds above the high-water mark.

        After the initial load, no version is published if there are no new rows.
        """
        state = self.state
        prior_count, high_water_mark = (
            (state["rows"], state["mark"]) if state else (0, None)
        )
        new_df = fetch_fn(high_water_mark)
        if state and (new_df := new_df.filter(col(key).isNotNull())).isEmpty():
            return new_df.limit(0)
        with self.output.publish() as version:
            appended_df = self.output.append(version, _ROWS_TABLE, new_df)
            new_count, high_water_mark = appended_df.selectExpr(
                "count(*)", f"bigint(max({key}))"
            ).first()
            schema = appended_df.schema.toDDL()
            version.write_facts(
                _STATE_TABLE,
                rows=prior_count + new_count,
                mark=high_water_mark,
                schema=schema,
            )
        return appended_df
