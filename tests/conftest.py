import os
from collections import defaultdict
from itertools import count
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from plantlake.session import build_session, release_scratch
from plantlake.sources.warehouse import Warehouse
from tests.support import extracts
from tests.support.running import plans_for_large_data

# Tests run thousands of tiny jobs, for which the JVM's optimising JIT compiler only adds overhead.
FAST_JIT_OPTIONS = "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m"


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": FAST_JIT_OPTIONS,
            "spark.sql.artifact.isolation.enabled": "false",
            "spark.sql.shuffle.partitions": "3",
            "spark.default.parallelism": "3",
            "spark.ui.showConsoleProgress": "false",
            # Use a zone with daylight saving to catch results that depend on the session time zone.
            "spark.sql.session.timeZone": "Europe/Paris",
        }
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    release_scratch()
    session.stop()


@pytest.fixture(scope="session")
def sample_dir():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return extracts.write_edge_case_extract(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return extracts.write(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, tmp_path / "ware house")


@pytest.fixture
def at_scale(spark):
    with plans_for_large_data(spark):
        yield


@pytest.fixture
def load(warehouse):
    """Return a function that appends rows to a Bronze table, with sequential IDs across calls."""
    id_counters = defaultdict(lambda: count(1))

    def append_rows(sheet, rows):
        rows_with_ids = [row | {"_id": next(id_counters[sheet])} for row in rows]
        staging_dir = warehouse.root.unique("_rows").create()
        pq.write_table(
            extracts.bronze(sheet, rows_with_ids), f"{staging_dir.path}/rows.parquet"
        )
        warehouse.bronze(sheet).adopt(staging_dir)

    return append_rows
