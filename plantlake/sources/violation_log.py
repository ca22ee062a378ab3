"""The log of data quality violations, which supports lookups by run without a full table scan."""

from collections.abc import Sequence
from hashlib import sha256

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from plantlake.sources.tables import AppendTable, Batch


class ViolationLog(AppendTable):
    """Stores each run's violations in one batch, labelled with the run until it is compacted."""

    def of_run(self, run_id: str) -> DataFrame:
        """Return the violations from a run's latest attempt, or no rows for an unknown run."""
        return self.scan(self._candidates(run_id)).filter(col("dag_run_id") == run_id)

    def record(
        self, run_id: str, tables: Sequence[str], violations_df: DataFrame
    ) -> None:
        """Write a run's violations, replacing those an earlier attempt logged for ``tables``."""
        in_run = col("dag_run_id") == run_id
        existing = self.batches_with(
            lambda df: df.filter(in_run), self._candidates(run_id)
        )
        if existing:
            retained_df = self.scan(existing).filter(
                ~(in_run & col("source_table").isin(*tables))
            )
            self.rewrite(existing, retained_df.unionByName(violations_df))
        else:
            self.append(violations_df, _run_label(run_id))

    def _candidates(self, run_id: str) -> list[Batch]:
        labels = ("", _run_label(run_id))
        return [batch for batch in self.batches() if batch.label in labels]


def _run_label(run_id: str) -> str:
    return sha256(run_id.encode()).hexdigest()[:16]
