"""The ID and logical timestamp of a job run.

Jobs never read the system clock. They take a :class:`Run`, so a retry or a backfill
produces the same rows as the first attempt.
"""

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column
from pyspark.sql.functions import expr

from plantlake.functions.times import timestamp_literal


@dataclass(frozen=True)
class Run:
    """A run ID, written to every audit column, and the run timestamp as a naive UTC datetime."""

    id: str
    now: datetime

    def __post_init__(self) -> None:
        if not self.id:
            raise ValueError("a run needs an id")
        if self.now.tzinfo is not None:
            raise ValueError("give the run's time in UTC, without a zone")

    @property
    def wall_clock(self) -> Column:
        """The run timestamp as TIMESTAMP_NTZ, like all business timestamps."""
        return timestamp_literal(self.now)

    @property
    def instant(self) -> Column:
        """The run timestamp as TIMESTAMP_LTZ, independent of the session time zone."""
        return expr(f"TIMESTAMP_LTZ '{self.now.isoformat(' ')} UTC'")


# By default, named queries evaluate an extract as of this run.
DEFAULT_RUN = Run("run_1", datetime(2026, 6, 1))

# Cutoff for named queries that split data by time (two loads, or training and test data).
DEFAULT_CUTOFF = datetime(2026, 4, 1)
