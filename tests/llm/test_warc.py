"""Tests for the WARC data source and page round trips. All pages and archives are synthetic."""

import base64
import gzip
import hashlib
import io

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, create_map, length, lit, spark_partition_id

from tests.llm.support import with_conflicting_columns
from tests.support import assert_rows_equal, utc_timestamp, make_df
from tickloom.llm.warc_archive import (
    archive_pages,
    read_responses,
    read_revisits,
    resolve_revisits,
    restore_pages,
)
from tickloom.llm.warc_format import (
    encode_record,
    encode_gzip_member,
    extract_payload,
    scan_records,
)
from tickloom.llm.warc_source import read_warc, write_warc

PAGE_SCHEMA = {"page_id": "bigint", "url": "string", "html": "string"}

CHUNKED_RESPONSE = b"HTTP/1.1 200 OK\r\nTransfer-Encoding: chunked\r\n\r\n3\r\n<p>\r\n4;x=1\r\n\r\n\r\n\r\n0\r\n\r\n"
EXTERNAL_RECORDS = [
    b"WARC/1.0\r\nWARC-Type: warcinfo\r\nWARC-Date: soon\r\nContent-Length: 4\r\n\r\ninfo\r\n\r\n",
    b"WARC/1.0\r\nwarc-type:response\r\nWARC-Target-URI: http://a.test/\r\nWARC-Date: 2024-02-28T03:04:05Z\r\n"
    b"Content-Type: application/http;\r\n msgtype=response\r\nContent-Length: %d\r\n\r\n%s\r\n\r\n"
    % (len(CHUNKED_RESPONSE), CHUNKED_RESPONSE),
    b"WARC/1.0\nWARC-Type: resource\nWARC-Target-URI: http://b.test/\nContent-Length: 0\n\n\n\n",
]
LAYOUTS = {
    "plain": b"".join(EXTERNAL_RECORDS),
    "one member": gzip.compress(b"".join(EXTERNAL_RECORDS)),
    "a member each": b"".join(map(gzip.compress, EXTERNAL_RECORDS)),
    "sized members": b"".join(
        encode_gzip_member(record, 6) for record in EXTERNAL_RECORDS
    ),
}


def read_payloads(content):
    return [
        extract_payload(headers, read_block())
        for headers, read_block in scan_records(io.BytesIO(content))
    ]


@pytest.mark.parametrize("layout", LAYOUTS)
def test_scans_every_layout_with_or_without_reading_blocks(layout):
    assert read_payloads(LAYOUTS[layout]) == [b"info", b"<p>\r\n\r\n", b""]
    record_types = [
        headers["warc-type"] for headers, _ in scan_records(io.BytesIO(LAYOUTS[layout]))
    ]
    assert record_types == ["warcinfo", "response", "resource"]


def test_encoding_produces_valid_gzip_and_prevents_header_injection():
    record = encode_record(
        [("A", "x\r\nB: y" + "z" * 5000), ("C", None), ("Content-Length", "1")],
        b"block",
    )
    assert gzip.decompress(encode_gzip_member(record, 1) * 2) == record * 2
    ((headers, read_block),) = scan_records(io.BytesIO(encode_gzip_member(record, 1)))
    assert (headers, read_block()) == (
        {"a": "x%0D%0AB: y" + "z" * 5000, "content-length": "5"},
        b"block",
    )


@pytest.mark.parametrize(
    "content", [b"<html>", EXTERNAL_RECORDS[1][:-20], LAYOUTS["sized members"][:-9]]
)
def test_detects_corruption_when_blocks_are_skipped(content):
    with pytest.raises(ValueError):
        list(scan_records(io.BytesIO(content)))


def test_filter_pushdown_preserves_sql_semantics(spark, tmp_path):
    (tmp_path / "crawl.warc.gz").write_bytes(LAYOUTS["a member each"])
    (tmp_path / "unfinished.warc.gz.open").write_bytes(b"junk")
    records_df = read_warc(spark, str(tmp_path))
    uri = col("target_uri")
    for condition, expected in [
        (
            col("record_type").isin("response", "warcinfo")
            & (col("content_length") > 4),
            ["response"],
        ),
        (~uri.startswith("http://a.") & (length("payload") == 0), ["resource"]),
        (uri.isNull(), ["warcinfo"]),
        (
            col("date").between(utc_timestamp("03:04:05"), utc_timestamp("03:04:06")),
            ["response"],
        ),
        (lit(True), ["resource", "response", "warcinfo"]),
    ]:
        assert (
            sorted(row.record_type for row in records_df.filter(condition).collect())
            == expected
        )


def test_unneeded_payloads_are_not_decompressed(spark, tmp_path):
    resource_member, metadata_member = (
        encode_gzip_member(encode_record([("WARC-Type", record_type)], b"x" * 5000), 1)
        for record_type in ("resource", "metadata")
    )
    # Corrupt the second member's checksum, which is only verified when the member is fully decompressed.
    (tmp_path / "crawl.warc.gz").write_bytes(
        resource_member + metadata_member[:-8] + bytes(8) + resource_member
    )
    assert (
        read_warc(spark, str(tmp_path)).filter("record_type = 'resource'").count() == 2
    )
    assert read_warc(spark, str(tmp_path), ["record_type"]).count() == 3
    with pytest.raises(PySparkException, match="crawl.warc.gz is damaged"):
        read_warc(spark, str(tmp_path)).collect()


def test_rolls_over_files_and_reads_only_committed_files_in_parallel(spark, tmp_path):
    record_id = col("id").cast("string")
    records_df = spark.range(200, numPartitions=1).select(
        create_map(lit("N"), record_id), record_id.cast("binary")
    )
    write_warc(
        records_df.toDF("headers", "block"),
        tmp_path.as_uri(),
        gzip_level=0,
        file_bytes=1000,
    )
    first_file, *other_files = tmp_path.glob("*.warc")
    assert len(other_files) > 4
    # Simulate a partial, uncommitted file from a task attempt on a lost executor.
    first_file.with_stem(f"{first_file.stem}-lost").write_bytes(
        first_file.read_bytes()[:-9]
    )
    rows = (
        read_warc(spark, str(tmp_path))
        .select("payload", spark_partition_id())
        .collect()
    )
    assert sorted(int(payload) for payload, _ in rows) == list(range(200))
    assert len({partition for _, partition in rows}) >= min(
        spark.sparkContext.defaultParallelism, 2
    )


def test_files_pruned_by_filters_are_not_opened(spark, tmp_path):
    record_types = ["response", "revisit", None, " request ", "revisit"]
    schema = {"headers": "map<string, string>", "block": "binary"}
    write_warc(
        make_df(
            spark,
            schema,
            [([("WARC-Type", record_type)], b"") for record_type in record_types],
        ).coalesce(1),
        str(tmp_path),
        0,
    )
    records_df = read_warc(spark, str(tmp_path))
    assert [
        records_df.filter(condition).count()
        for condition in ("true", "record_type IS NULL", "record_type = 'request'")
    ] == [5, 1, 1]
    non_revisit_file, revisit_file = sorted(
        tmp_path.glob("*.warc"), key=lambda file: b"revisit" in file.read_bytes()
    )
    # Corrupt this file so that any attempt to read it raises.
    non_revisit_file.write_bytes(b"junk")
    assert records_df.filter("record_type = 'revisit'").count() == 2
    assert records_df.filter("record_type NOT IN ('request', 'response')").count() == 2
    assert records_df.filter(col("file").endswith(revisit_file.name)).count() == 2
    assert records_df.filter("record_type = 'warcinfo'").count() == 0
    with pytest.raises(PySparkException, match="is damaged"):
        records_df.count()


def test_round_trip_preserves_pages_and_deduplicates_payloads(spark, tmp_path):
    duplicate_html = "<p>née 東京</p>"
    warc_like_payload = "\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n\0"
    pages = [(n, f"http://a.test/{n}?q=é", duplicate_html) for n in (1, 7, 7, 3, None)]
    pages += [
        (10, None, None),
        (11, "", ""),
        (12, "http://b.test/", warc_like_payload),
        (13, "http://c.test/", "long " * 10**6),
    ]
    archive_pages(
        with_conflicting_columns(make_df(spark, PAGE_SCHEMA, pages).repartition(3)),
        str(tmp_path),
        lit(utc_timestamp("03:04:05")),
    )
    assert_rows_equal(
        restore_pages(spark, str(tmp_path)),
        [(page_id, url, html or "") for page_id, url, html in pages],
    )
    records_df = resolve_revisits(
        read_responses(spark, str(tmp_path)), read_revisits(spark, str(tmp_path))
    )
    revisits_df = records_df.filter("record_type = 'revisit'").select(
        "page_id", "refers_to"
    )
    assert_rows_equal(revisits_df, [(1, 7), (3, 7), (None, 7), (10, 11)])
    archive_bytes = b"".join(
        gzip.decompress(file.read_bytes()) for file in tmp_path.glob("*.warc.gz")
    )
    assert archive_bytes.count(duplicate_html.encode()) == 2
    assert (
        archive_bytes.count(
            b"sha1:" + base64.b32encode(hashlib.sha1(duplicate_html.encode()).digest())
        )
        == 5
    )
    assert archive_bytes.count(b"WARC-Date: 2024-02-28T03:04:05Z\r\n") == len(pages)


def test_archive_respects_min_revisit_bytes_and_handles_empty_input(spark, tmp_path):
    pages_df = make_df(
        spark, PAGE_SCHEMA, [(1, "u", "é"), (2, "u", "é"), (3, "u", "e"), (4, "u", "e")]
    )
    archive_pages(pages_df, str(tmp_path / "some"), min_revisit_bytes=2)
    assert_rows_equal(
        read_revisits(spark, str(tmp_path / "some")).select("page_id"), [(1,)]
    )
    archive_pages(make_df(spark, PAGE_SCHEMA, []), str(tmp_path / "none"))
    assert restore_pages(spark, str(tmp_path / "none")).count() == 0
