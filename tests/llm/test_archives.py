import gzip
import hashlib
from pathlib import Path

import pytest

from tests.conftest import Stopped
from tests.llm.corpus import pages, generate_text
from tests.support import assert_same_table, collect_rows
from uptally.folders import Folder
from uptally.llm import queries, queries_sql
from uptally.llm.archives import read_archives, write_archives

CRAWL = [
    (n, f"https://site.example/{n}", generate_text(n % 350, 100)) for n in range(400)
]
SMALL_SIZE_LIMITS = {"file_bytes": 20_000, "shard_bytes": 100_000}


def read_archive_files(folder: Path) -> dict[str, bytes]:
    return {path.name: path.read_bytes() for path in sorted(folder.glob("*.warc.gz"))}


def test_edge_case_pages_round_trip_and_duplicates_refer_to_highest_id(spark, tmp_path):
    # The URL and payload are crafted to look like parts of a WARC record.
    forged_payload = "é\r\n\r\nWARC/1.1\r\nContent-Length: 1\r\n\r\n"
    long_text = generate_text(1, 300_000)
    rows = [
        (1, None, None),
        (2, "", ""),
        (None, "n", forged_payload),
        (3, "a é\r\nWARC-Type: x", forged_payload),
        *[(4, "u", long_text)] * 2,
        (4, "u", "x"),
    ]
    folder = f"{tmp_path}/odd name%20[1]"
    write_archives(pages(spark, rows), folder)
    records_df = read_archives(spark, folder)
    assert collect_rows(
        records_df,
        "page_id",
        "record_type",
        "payload",
        "payload_bytes",
        "refers_to",
        "url",
    ) == [
        (None, "revisit", None, len(forged_payload) + 1, 3, "n"),
        (1, "revisit", None, 0, 2, None),
        (2, "response", b"", 0, None, None),
        (
            3,
            "response",
            forged_payload.encode(),
            len(forged_payload) + 1,
            None,
            "a%20%C3%A9%0D%0AWARC-Type:%20x",
        ),
        (4, "response", long_text.encode(), len(long_text), None, "u"),
        (4, "response", b"x", 1, None, "u"),
        (4, "revisit", None, len(long_text), 4, "u"),
    ]
    assert len(set(collect_rows(records_df, "record_id"))) == len(rows)


def test_payloads_below_revisit_threshold_stay_responses_and_empty_input_writes_empty_archive(
    spark, tmp_path
):
    pages_df = pages(
        spark, [(1, "u", "ab"), (2, "u", "ab"), (3, "u", "abc"), (4, "u", "abc")]
    )
    write_archives(pages_df, f"{tmp_path}/some", revisit_from_bytes=3)
    assert collect_rows(
        read_archives(spark, f"{tmp_path}/some"), "page_id", "refers_to"
    ) == [(1, None), (2, None), (3, 4), (4, None)]
    assert write_archives(pages_df.limit(0), f"{tmp_path}/none").isEmpty()
    assert read_archives(spark, f"{tmp_path}/none").isEmpty()


def test_files_are_sorted_size_limited_and_identical_after_crash_or_repartition(
    spark, tmp_path, monkeypatch
):
    manifest = collect_rows(
        write_archives(pages(spark, CRAWL), f"{tmp_path}/first", **SMALL_SIZE_LIMITS)
    )
    files = read_archive_files(tmp_path / "first")
    assert [row[:3] for row in manifest] == [
        (name, len(data), hashlib.sha256(data).hexdigest())
        for name, data in files.items()
    ]
    assert [
        n for *_, first_id, last_id in manifest for n in range(first_id, last_id + 1)
    ] == list(range(400))
    assert (
        1 < len({name[:12] for name in files}) < len(files)
        and 19_000 < max(map(len, files.values())) <= 20_000
    )
    assert all(
        gzip.decompress(data).startswith(b"WARC/1.1\r\nWARC-Type: warcinfo\r\n")
        for data in files.values()
    )

    def failing_rename(*_):
        raise Stopped

    shuffled_df = pages(spark, CRAWL[::-1]).repartition(5)
    second_dir = f"{tmp_path}/second"
    with monkeypatch.context() as patch, pytest.raises(Stopped):
        patch.setattr(Folder, "rename", failing_rename)
        write_archives(shuffled_df, second_dir, **SMALL_SIZE_LIMITS)
    with pytest.raises(Exception, match="PATH_NOT_FOUND"):
        read_archives(spark, second_dir)
    assert (
        collect_rows(write_archives(shuffled_df, second_dir, **SMALL_SIZE_LIMITS))
        == manifest
        and read_archive_files(Path(second_dir)) == files
    )
    with pytest.raises(FileExistsError):
        write_archives(shuffled_df, second_dir)


def test_reader_rejects_corrupted_payload(spark, tmp_path):
    write_archives(pages(spark, [(1, "u", "original")]), str(tmp_path))
    # Simulate corruption by changing one payload byte.
    (path,) = tmp_path.glob("*.warc.gz")
    path.write_bytes(
        gzip.compress(
            gzip.decompress(path.read_bytes()).replace(b"original", b"0riginal")
        )
    )
    with pytest.raises(Exception, match="is damaged"):
        read_archives(spark, str(tmp_path)).collect()


def test_query_matches_reference_sql(spark, data_dir, duck):
    expected = duck.sql(queries_sql.ARCHIVED_PAGES).to_arrow_table()
    assert_same_table(queries.archived_pages(spark, data_dir).toArrow(), expected)
