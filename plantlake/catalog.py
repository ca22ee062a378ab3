"""Registry of named queries from all packages. Each takes a session and an extract directory."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from plantlake.audits import queries as audits
from plantlake.ingestion import queries as ingestion
from plantlake.ml import queries as ml
from plantlake.models import queries as models
from plantlake.quality import queries as quality
from plantlake.reports import queries as reports
from plantlake.streaming import queries as streaming
from plantlake.upkeep import queries as upkeep

QUERIES: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: member
    for module in (ingestion, quality, models, audits, reports, streaming, upkeep, ml)
    for name, member in vars(module).items()
    if inspect.isfunction(member)
    and member.__module__ == module.__name__
    and name[0] != "_"
}
