import hashlib
from pathlib import Path

import pytest
from plantlake.ingestion import queries
from plantlake.runs import DEFAULT_RUN
from plantlake.schemas import (
    CHANGEOVERS,
    ORDERS,
    PROGRESS,
    READINGS,
    SCRAP,
    SHEETS,
    STOPS,
)
from plantlake.session import session_with_defaults
from plantlake.sources import drop_folder
from plantlake.sources.folders import Folder
from tests.support import extracts, plain_ingestion
from tests.support.compare import values
from tests.support.scans import logged_events, get_task_metrics
from tests.support.workbooks import RawCell, build_export

FULL = build_export(
    {
        ORDERS: [
            ["Code OF", "Qté Prévue"],
            ["OF1", 12.5],
            [],
            ["N/A", None],
            [None, "12,5"],
        ],
        STOPS: [
            ["Durée (min)", " TYPE ", "Date Début"],
            [1.005, " Panne ", "29/3/2026 2:30"],
        ],
        SCRAP: [["Code OF", "Quantité"], *([f"OF{n}", n] for n in range(2100))],
        READINGS: [["TRS (%)", "Cadence Réelle (pcs/min)"], ["85%", "1e-2"]],
        PROGRESS: [
            ["Date Rapport"],
            [RawCell('s="2"', "<v>46115.25</v>")],
            ["31/02/2026"],
        ],
        CHANGEOVERS: [["Machine"], ["M1"], ["M1"]],
    }
)
SMALL_EXPORT = build_export(
    {ORDERS: [["Code OF"], ["OF2"]], SCRAP: [["Motif"], ["Casse"]], STOPS: [["Type"]]}
)
PARTIALLY_VALID_EXPORT = build_export(
    {ORDERS: [["Unknown"], [1]], STOPS: [["Motif"], ["Réglage"]]}
)
INVALID_SECOND_SHEETS = {
    "unknown header": [["Motif", "Couleur"], ["x"]],
    "doubled header": [["Motif", "MOTIF"], ["x"]],
    "no header": [["Motif"], ["x", "stray"]],
    "overflow": [["Durée (min)"], *[[1]] * 1500, [1e8]],
}

# The corrupt files are synthetic: a truncated file, an editor lock file and a zero-byte file.
EDGE_CASE_FILES = {
    "b full é.xlsx": FULL,
    "c copy [1] 100%.xlsx": FULL,
    "Z small.xlsx": SMALL_EXPORT,
    "half.xlsx": PARTIALLY_VALID_EXPORT,
    "_line=3.xlsx": build_export({ORDERS: [["Code OF"], ["OF3"]]}),
    ".dot.xlsx": build_export({ORDERS: [["Code OF"], ["OF4"]]}, inline=True),
    "cut.xlsx": FULL[:900],
    "~$lock.xlsx": b"someone",
    "nothing.xlsx": b"",
    "five sheets.xlsx": build_export(
        {ORDERS: [["Code OF"], ["OF5"]]}, without=PROGRESS
    ),
    "upper.XLSX": SMALL_EXPORT,
    "notes.txt": b"hello",
    "archive/2026-01-01/old.xlsx": build_export({ORDERS: [["Code OF"], ["OF6"]]}),
    "day=1/nested.xlsx": build_export({ORDERS: [["Code OF"], ["OF7"]]}),
    "folder.xlsx/inside.xlsx": build_export({ORDERS: [["Code OF"], ["OF8"]]}),
    **{
        f"{defect}{suffix}.xlsx": build_export(
            {ORDERS: [["Ligne"], ["L"]], STOPS: rows}
        )
        for defect, rows in INVALID_SECOND_SHEETS.items()
        for suffix in ("", " (2)")
    },
}


def sha256(content: bytes) -> str:
    return hashlib.sha256(content).hexdigest()


@pytest.fixture(scope="module", params=["sample", "odd"])
def case(request, sample_dir, tmp_path_factory):
    """Return an extract directory and its expected result from the reference implementation."""
    data_dir = sample_dir
    if request.param == "odd":
        ledger = [
            extracts.make_ledger_row(
                4, "renamed.xlsx", sha256(PARTIALLY_VALID_EXPORT), ORDERS
            )
        ]
        folder = tmp_path_factory.mktemp("odd")
        data_dir = extracts.write(
            folder, {SCRAP: [{"_id": 2**40}]}, ledger, EDGE_CASE_FILES
        )
    return data_dir, plain_ingestion.ingest(data_dir)


@pytest.fixture
def dropped(tmp_path):
    folder = tmp_path / "drop folder"
    folder.mkdir()
    for name, content in {
        "a.xlsx": FULL,
        "b.xlsx": SMALL_EXPORT,
        "cut.xlsx": FULL[:900],
    }.items():
        (folder / name).write_bytes(content)
    return folder


def list_workbook_paths(folder: Path) -> list[str]:
    return sorted(str(path.relative_to(folder)) for path in folder.rglob("*.xlsx"))


def get_loaded_sheets(expected: plain_ingestion.IngestionResult) -> list[dict]:
    return [sheet for sheet in expected.report if sheet["status"] == "loaded"]


def test_out_of_range_date_counts_as_unparseable(spark, tmp_path):
    content = build_export(
        {ORDERS: [["Date Début"], [RawCell('s="1"', "<v>20260105</v>")]]}
    )
    data_dir = extracts.write(tmp_path, {}, files={"a.xlsx": content})
    losses_df = queries.workbook_type_losses(spark, data_dir)
    assert values(losses_df, "n_lost", "example_lost") == [(1, "20260105")]


def test_archive_skips_file_replaced_after_read(spark, dropped):
    processed_df = spark.sql(
        f"SELECT 'a.xlsx' AS filename, '{sha256(SMALL_EXPORT)}' AS file_hash"
    )
    drop_folder.archive(processed_df, Folder(spark, dropped), DEFAULT_RUN.now.date())
    assert list_workbook_paths(dropped) == ["a.xlsx", "b.xlsx", "cut.xlsx"]


def test_scan_reads_filenames_with_colons(spark, dropped):
    (dropped / "06:00.xlsx").write_bytes(PARTIALLY_VALID_EXPORT)
    file_hashes = dict(
        values(drop_folder.scan(Folder(spark, dropped)), "filename", "file_hash")
    )
    assert file_hashes == {
        path.name: sha256(path.read_bytes()) for path in dropped.iterdir()
    }


def test_unpack_prevents_path_traversal_and_overwrites(spark, dropped, tmp_path):
    files = [
        (path, SMALL_EXPORT) for path in ("../escaped.xlsx", "a.xlsx", "new/c.xlsx")
    ]
    workbooks_df = spark.createDataFrame(files, "file_path string, file_bytes binary")
    drop_folder.unpack_workbooks(workbooks_df, Folder(spark, dropped))
    assert list_workbook_paths(dropped) == [
        "a.xlsx",
        "b.xlsx",
        "cut.xlsx",
        "new/c.xlsx",
    ]
    assert (dropped / "a.xlsx").read_bytes() == FULL
    assert not (tmp_path / "escaped.xlsx").exists()


def test_archive_distributes_files_across_tasks_without_overwriting(spark, tmp_path):
    folder = tmp_path / "drop"
    archive_dir = folder / "archive/2026-06-01"
    archive_dir.mkdir(parents=True)
    names = [f"{n}{suffix}.xlsx" for n in range(20) for suffix in ("", "~1")]
    for name in names:
        (folder / name).write_text(name)
    for name in names[::2]:
        (archive_dir / name).write_text("earlier")
    file_hashes = [(name, sha256(name.encode())) for name in names]
    processed_df = spark.createDataFrame(
        file_hashes, "filename string, file_hash string"
    ).coalesce(1)
    with logged_events(spark, tmp_path / "events") as events:
        drop_folder.archive(processed_df, Folder(spark, folder), DEFAULT_RUN.now.date())
    contents = sorted(path.read_text() for path in archive_dir.iterdir())
    assert contents == sorted(names + ["earlier"] * 20)
    records_per_task = [
        task["Shuffle Read Metrics"]["Total Records Read"]
        for task in get_task_metrics(events)
    ]
    assert max(records_per_task) < sum(records_per_task) == len(names)


@pytest.mark.parametrize("settings", [{}, {"spark.sql.files.maxPartitionBytes": "1g"}])
def test_scan_distributes_large_workbooks_across_tasks(
    spark, tmp_path, monkeypatch, settings
):
    monkeypatch.setattr(drop_folder, "BYTES_PER_TASK", 1 << 20)
    # The files are synthetic: only their sizes matter.
    sizes = [400_000] * 8 + [100] * 90
    for n, size in enumerate(sizes):
        (tmp_path / f"{n}.xlsx").write_bytes(bytes(size))
    session = session_with_defaults(spark, settings)
    files_df = drop_folder.scan(Folder(session, tmp_path))
    file_sizes_df = files_df.selectExpr(
        "spark_partition_id() AS task", "length(content) AS size"
    )
    bytes_per_task = values(file_sizes_df.groupBy("task").sum("size"), "sum(size)")
    assert sum(bytes_per_task) == sum(sizes)
    assert max(bytes_per_task) <= drop_folder.BYTES_PER_TASK
    assert len(bytes_per_task) < len(sizes) / 4
    assert files_df.sparkSession is session
