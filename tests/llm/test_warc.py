"""Test that reading a WARC archive returns exactly the records written. All pages and fake records are synthetic."""

import gzip
import random

import pytest

from cashtide.llm.jobs import archived_pages
from cashtide.llm.warc import (
    CorruptArchiveError,
    read_warc,
    resolve_revisits,
    write_warc,
)
from tests.compare import assert_same_rows, collect_sorted_rows
from tests.llm.corpus import (
    assert_job_matches_reference,
    create_dataframe,
    generate_text,
)

PAGE_SCHEMA = "page_id long, url string, html string"


def make_warc_record(block: bytes, page_id: int = 666) -> bytes:
    header = f"WARC/1.0\r\nwarc-type: resource\r\nPage-ID:\r\n {page_id}\r\nContent-Length: {len(block)}\r\n\r\n"
    return header.encode() + block + b"\r\n\r\n"


@pytest.mark.parametrize("compress", [True, False])
def test_round_trip_preserves_edge_case_pages(spark, tmp_path, compress):
    large_html = "é" * 500
    pages = [
        (1, "http://a/", large_html),
        (3, None, large_html),
        (None, "http://b/", large_html),
        (4, "", None),
        (5, "u", ""),
    ]
    pages += [
        (6, "u", "x" * 999),
        (7, "u", "x" * 999),
        *[(8, "u", "y" * 2000)] * 2,
        (9, "u", generate_text(9, 5000)),
    ]
    pages += [
        (
            10,
            "http://c/\r\nWARC-Type: forged",
            (make_warc_record(b"inner") * 30).decode(),
        )
    ]
    archive_dir = f"{tmp_path}/an archive 100%"
    write_warc(
        create_dataframe(
            spark, f"{PAGE_SCHEMA}, digest int", [(*page, 0) for page in pages]
        ),
        archive_dir,
        compress=compress,
    )

    records = resolve_revisits(
        read_warc(spark, archive_dir, split_bytes=4000)
    ).collect()
    assert_same_rows(
        [(row.page_id, bytes(row.payload).decode()) for row in records],
        [(page[0], page[2] or "") for page in pages],
    )
    assert {
        row.page_id: row.refers_to for row in records if row.record_type != "response"
    } == {1: 3, None: 3}
    urls = {row.page_id: row.url for row in records}
    assert (urls[3], urls[4], urls[10]) == (
        None,
        "",
        "http://c/%0D%0AWARC-Type:%20forged",
    )
    contents = [
        file.read_bytes()
        for file in tmp_path.glob("*/*.warc.gz" if compress else "*/*.warc")
    ]
    raw = b"".join(map(gzip.decompress, contents) if compress else contents)
    assert (
        raw.startswith(b"WARC/1.1\r\n")
        and raw.endswith(b"\r\n\r\n")
        and raw.count(large_html.encode()) == 1
    )


def test_archives_nested_in_payloads_are_not_parsed_as_records(
    spark, tmp_path, configure
):
    configure(
        {
            "spark.sql.files.maxPartitionBytes": "1009",
            "spark.sql.files.openCostInBytes": "0",
        }
    )

    def make_gzip_member(data):
        return gzip.compress(data, compresslevel=0)

    # A nested record without its trailing CRLFs shares those of the enclosing record, so a real record follows it.
    decoys = [
        make_warc_record(b"x") * 12,
        make_warc_record(b"y")[:-4],
        make_gzip_member(make_warc_record(b"z")) * 6,
    ]
    decoys += [b"WARC/1.1\r\n" * 20, b"\x1f\x8b\x08", b""]
    blocks = random.Random(1).choices(decoys, k=40)
    records = [make_warc_record(block, page_id) for page_id, block in enumerate(blocks)]
    (tmp_path / "plain.warc").write_bytes(b"".join(records))
    (tmp_path / "members.warc.gz").write_bytes(b"".join(map(make_gzip_member, records)))
    (tmp_path / "whole.warc.gz").write_bytes(make_gzip_member(b"".join(records)))
    (tmp_path / "empty.warc").touch()
    rows = read_warc(spark, str(tmp_path), split_bytes=211).collect()
    assert_same_rows(
        [(row.page_id, bytes(row.payload)) for row in rows], list(enumerate(blocks)) * 3
    )


def test_corrupt_archive_raises_only_in_strict_mode(spark, tmp_path):
    (tmp_path / "cut.warc").write_bytes(
        make_warc_record(b"whole", 1)
        + make_warc_record(make_warc_record(b"inner") * 3, 2)[:-20]
    )
    with pytest.raises(
        CorruptArchiveError,
        match=f"byte {len(make_warc_record(b'whole', 1))} of .*cut.warc",
    ):
        read_warc(spark, str(tmp_path))
    assert collect_sorted_rows(
        read_warc(spark, str(tmp_path), strict=False), "page_id"
    ) == [(1,)]


def test_truncated_gzip_returns_complete_records_in_non_strict_mode(spark, tmp_path):
    members = [
        gzip.compress(
            make_warc_record(random.Random(page_id).randbytes(100_000), page_id)
        )
        for page_id in range(3)
    ]
    (tmp_path / "cut.warc.gz").write_bytes(b"".join(members)[:-100])
    with pytest.raises(Exception, match="cut.warc.gz"):
        read_warc(spark, str(tmp_path))
    assert collect_sorted_rows(
        read_warc(spark, str(tmp_path), strict=False), "page_id"
    ) == [(0,), (1,)]


def test_large_gzip_member_is_streamed_record_by_record(spark, tmp_path):
    record = make_warc_record(b"x" * 10_000)
    (tmp_path / "large.warc.gz").write_bytes(
        gzip.compress(record * 5000, compresslevel=1)
    )
    df = read_warc(spark, str(tmp_path))
    assert collect_sorted_rows(
        df, "count(*)", "max(offset)", "min(length(payload))"
    ) == [(5000, 4999 * len(record), 10_000)]


def test_round_trip_works_on_hadoop_only_filesystem(spark, small_books, tmp_path):
    spark._jsc.hadoopConfiguration().set(
        "fs.viewfs.mounttable.archives.link./mounted", tmp_path.as_uri()
    )
    viewfs_df = archived_pages(spark, small_books, "viewfs://archives/mounted/pages")
    assert list(tmp_path.glob("pages/*.warc.gz"))
    assert_same_rows(viewfs_df.collect(), archived_pages(spark, small_books).collect())


def test_record_over_16_mib_is_not_truncated(spark, tmp_path):
    write_warc(
        spark.sql("SELECT 1 AS page_id, 'u' AS url, repeat('ab', 9000000) AS html"),
        f"{tmp_path}/archive",
    )
    assert collect_sorted_rows(
        read_warc(spark, f"{tmp_path}/archive"), "length(payload)"
    ) == [(18_000_000,)]


@pytest.mark.parametrize("kept", ["true", "false"])
def test_job_matches_reference(spark, sample_books, tmp_path, kept):
    pages = spark.read.parquet(f"{sample_books}/pages.parquet")
    duplicates = pages.selectExpr(
        "400 - 2 * page_id", "url", "IF(page_id % 9 = 0, NULL, html)"
    )
    pages.union(duplicates).where(kept).write.parquet(f"{tmp_path}/pages.parquet")
    assert_job_matches_reference(spark, archived_pages, "pages", str(tmp_path))
