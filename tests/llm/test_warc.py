import gzip
from datetime import datetime
from random import Random

import pytest
from pyspark.errors import PythonException

from plantlake.llm import queries, warc
from plantlake.llm.definitions import ARCHIVED_PAGES_SQL
from plantlake.sources.folders import Folder
from tests.llm.corpora import make_df, generate_prose, run_sql, collect_concurrently
from tests.support.compare import assert_same_rows, to_records, values


def make_gzip_member(block: bytes, level: int = 6) -> bytes:
    header = b"WARC/1.0\r\nWARC-Type: resource\r\ncontent-length:  %d\r\n\r\n" % len(
        block
    )
    return gzip.compress(header + block + b"\r\n\r\n", level)


def test_round_trip_matches_reference_sql(result_of, corpus_dir):
    actual = result_of(queries.warc_round_trip, corpus_dir)
    assert_same_rows(actual, run_sql(corpus_dir, ARCHIVED_PAGES_SQL))


def test_revisit_records_omit_payload_and_reference_original_response(
    spark, tmp_path, at_scale
):
    texts = [
        generate_prose(n, 30) if n % 3 == 0 else generate_prose(1, 30)
        for n in range(60)
    ]
    pages = make_df(
        spark, [(n, f"http://example.org/{n}", t) for n, t in enumerate(texts)], "pages"
    )
    folder = Folder(spark, tmp_path / "web archive")
    warc.write_pages(pages, folder, datetime(2026, 6, 1))

    records = [
        row | dict(row["headers"]) for row in to_records(warc.read_records(folder, 700))
    ]
    by_page_id = {int(row["page-id"]): row for row in records}
    assert len(records) == len(texts)
    for page_id, text in enumerate(texts):
        is_revisit = page_id % 3 and page_id > 1
        assert by_page_id[page_id]["payload"] == (b"" if is_revisit else text.encode())
        original_id = by_page_id[1]["warc-record-id"] if is_revisit else None
        assert by_page_id[page_id].get("warc-refers-to") == original_id
    with pytest.raises(OSError):
        warc.write_pages(pages.limit(0), folder, datetime(2026, 6, 1))


def test_reads_each_record_once_for_any_split_size_with_nested_archives(
    spark, tmp_path
):
    rng = Random(1)
    inner_archive = b"".join(make_gzip_member(rng.randbytes(500)) for _ in range(300))
    blocks = [
        b"",
        inner_archive,
        b"\x1f\x8b\x08" * 50,
        make_gzip_member(b"x"),
        rng.randbytes(90_000),
    ]
    blocks += [rng.randbytes(n) for n in range(0, 4_000, 100)] + [
        gzip.compress(b"no record")
    ]
    members = [make_gzip_member(block, level=0) for block in blocks]
    (tmp_path / "crawl.warc.gz").write_bytes(b"".join(members))
    (tmp_path / "empty.warc.gz").touch()

    expected = [(len(b"".join(members[:n])), block) for n, block in enumerate(blocks)]
    split_sizes = (len(members[0]) * 11, expected[2][0], expected[2][0] + 1, 1 << 30)
    jobs = (
        lambda size=size: warc.read_records(Folder(spark, tmp_path), size)
        for size in split_sizes
    )
    for actual in collect_concurrently(*jobs):
        assert values(actual, "offset", "payload") == expected


@pytest.mark.parametrize("kept_after_damage", [0, 2_000])
def test_corruption_raises_regardless_of_split_boundaries(
    spark, tmp_path, kept_after_damage
):
    # Deliberately corrupt the archive just after the start of its second split.
    archive = b"".join(make_gzip_member(Random(n).randbytes(100)) for n in range(30))
    (tmp_path / "a.warc.gz").write_bytes(
        archive[:3_000] + archive[len(archive) - kept_after_damage :]
    )
    with pytest.raises(PythonException, match="a.warc.gz is damaged"):
        warc.read_records(Folder(spark, tmp_path), split_bytes=2_500).collect()
