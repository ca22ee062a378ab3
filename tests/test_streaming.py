"""Streaming results must not depend on arrival order, micro-batch boundaries or restarts."""

import random
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from plantlake.plans.quality import read_validation_results
from plantlake.runs import DEFAULT_RUN
from plantlake.schemas import ORDERS, SCRAP, SHEETS, STOPS
from plantlake.streaming import orders, sinks, stops
from plantlake.streaming.sinks import DeduplicatedTable, KeyedTable
from tests.support import extracts
from tests.support.compare import assert_same_rows, run_reference_query, values
from tests.support.extracts import at
from tests.support.faults import stop_at
from tests.support.scans import count_rows_scanned_from, rows_scanned
from tests.support.worked_example import stop

JOBS = {
    "stream_order_state": (
        orders.update_order_state,
        lambda w: orders.get_order_state_table(w).read(),
    ),
    "stream_order_losses": (
        orders.update_order_losses,
        lambda w: orders.get_order_losses_table(w).read(),
    ),
    "stream_stop_dedup": (
        stops.update_distinct_stops,
        lambda w: stops.get_distinct_stops_table(w).read(),
    ),
    "stream_downtime_windows": (
        stops.update_shift_downtime,
        lambda w: stops.get_shift_downtime_table(w).read(),
    ),
    "stream_stop_bursts": (stops.update_bursts, stops.bursts),
}


@pytest.fixture
def replay(warehouse, load, tmp_path, monkeypatch):
    """Run a job on three batches, crashing after the second is written but before it is checkpointed."""
    monkeypatch.setattr(sinks, "COMPACT_AFTER", 1)
    rng = random.Random(3)
    rows = {
        sheet: extracts.generate_edge_case_rows(sheet, rng, 300)
        for sheet in (ORDERS, STOPS, SCRAP)
    }

    def run(job, sink: tuple[type, str]) -> str:
        for batch_index in range(3):
            for sheet in rows:
                load(sheet, rows[sheet][100 * batch_index : 100 * (batch_index + 1)])
            if batch_index == 1:
                with stop_at(*sink, after=True), pytest.raises(StreamingQueryException):
                    job(warehouse, DEFAULT_RUN)
            else:
                job(warehouse, DEFAULT_RUN)
        rows_with_ids = {
            s: [row | {"_id": n} for n, row in enumerate(rows[s], 1)] for s in rows
        }
        return extracts.write(tmp_path / "all rows", rows_with_ids)

    return run


@pytest.mark.parametrize("name", JOBS)
def test_batch_replay_is_idempotent(warehouse, replay, name):
    job, read_result = JOBS[name]
    sink = (
        (DeduplicatedTable, "add_unseen")
        if name == "stream_stop_dedup"
        else (KeyedTable, "upsert")
    )
    data_dir = replay(job, sink)
    assert_same_rows(read_result(warehouse), run_reference_query(data_dir, name))


def test_uses_rocksdb_state_store_and_preserves_session_config(spark, warehouse, load):
    original_conf = spark.conf.getAll
    load(STOPS, [stop("OF1", "03-29 05:59"), stop("OF1", "03-29 06:00")])
    stops.update_shift_downtime(warehouse, DEFAULT_RUN)
    table = stops.get_shift_downtime_table(warehouse)
    assert values(table.read(), "window_start") == [
        at("03-28 22:00"),
        at("03-29 06:00"),
    ]
    assert list(Path(table.checkpoint.path).rglob("*.changelog"))
    assert spark.conf.getAll == original_conf


def test_late_arriving_stop_merges_two_bursts(warehouse, load):
    def process_batch(*times, **overrides):
        load(STOPS, [stop("OF1", f"03-29 {time}", **overrides) for time in times])
        stops.update_bursts(warehouse, DEFAULT_RUN)
        return values(stops.bursts(warehouse), "first_start", "n_stops")

    separate_bursts = [(at("03-29 01:00"), 3), (at("03-29 03:00"), 3)]
    assert (
        process_batch("01:00", "01:30", "02:00", "03:00", "03:00", "03:10", "03:41")
        == separate_bursts
    )
    assert process_batch("02:30", reason=None) == separate_bursts
    assert process_batch("02:30", "00:30") == [(at("03-29 00:30"), 8)]


@pytest.mark.parametrize("job", [stops.update_distinct_stops, stops.update_bursts])
def test_batch_with_late_stop_scans_only_affected_days(
    spark, warehouse, load, tmp_path, job
):
    unaffected_stops = [stop("OF1", "01-20 12:00", machine=f"M{n}") for n in range(50)]
    load(STOPS, [stop("OF1", "01-01 12:00"), *unaffected_stops])
    job(warehouse, DEFAULT_RUN)
    load(STOPS, [stop("OF1", "01-01 12:10"), stop("OF1", "02-12 12:00")])
    with rows_scanned(spark, tmp_path / "events") as scanned:
        job(warehouse, DEFAULT_RUN)
    assert 1 <= count_rows_scanned_from(scanned, "/live/") <= 2


def test_burst_spans_midnight(warehouse, load):
    for start in ("01-05 23:50", "01-06 00:20", "01-05 23:20", "01-06 00:51"):
        load(STOPS, [stop("OF1", start)])
        stops.update_bursts(warehouse, DEFAULT_RUN)
    actual = values(stops.bursts(warehouse, min_stops=1), "first_start", "n_stops")
    assert actual == [(at("01-05 23:20"), 3), (at("01-06 00:51"), 1)]
