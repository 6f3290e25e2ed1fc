"""Test that WARC archives round-trip exactly, for both full reads and single-record lookups."""

from __future__ import annotations

import io
import re
from collections import Counter
from datetime import datetime
from hashlib import sha256

import pytest
import zstandard
from pyspark.errors import PythonException
from pyspark.sql.functions import col, length, lit, sha2

from repotide.llm import queries, sql, warc
from repotide.llm.seekable import FrameReader
from tests.compare import assert_same_rows, run_sql
from tests.llm.corpora import generate_words, load_sample_rows

CAPTURED_AT = datetime(2025, 1, 2, 3, 4, 5)

# Synthetic pages. One URL and one payload mimic WARC headers to verify that content cannot forge a record.
SHARED_PAYLOAD = "<p>é" + "x" * 95
FORGED_HEADER_PAYLOAD = "a\r\n\r\nWARC/1.1\r\nWARC-Type: revisit\r\n\r\n" * 3
PAGES = [
    (7, "http://a.example/7", SHARED_PAYLOAD),
    (3, "http://a.example/3", SHARED_PAYLOAD),
    (3, "http://a.example/3", SHARED_PAYLOAD),
    (None, None, SHARED_PAYLOAD),
    (4, "http://a.example/4", SHARED_PAYLOAD[:-1]),
    (5, "http://a.example/5", SHARED_PAYLOAD[:-1]),
    (6, "http://a.example/é\r\nWARC-Type: revisit", FORGED_HEADER_PAYLOAD),
    (8, "", None),
    (9, "http://a.example/9", ""),
    (10, "http://a.example/long", " ".join(generate_words(0, 30_000))),
    *(
        (100 + page, f"http://b.example/{page}", " ".join(generate_words(page, 60)))
        for page in range(60)
    ),
]


def create_pages_df(spark, rows):
    df = spark.createDataFrame(rows, "page_id long, url string, html string")
    return df.withColumns(
        dict.fromkeys(("payload", "digest", "capture", "record_id"), lit("extra"))
    )


@pytest.fixture(scope="module")
def archive(strained, tmp_path_factory):
    archive_dir = tmp_path_factory.mktemp("archives") / "with space"
    warc.write_archive(
        create_pages_df(strained, PAGES),
        str(archive_dir),
        CAPTURED_AT,
        frame_bytes=1500,
        frames_per_bundle=3,
    )
    return archive_dir


def read_warc_records(spark, archive_dir):
    return warc.read_records(warc.read_index(spark, str(archive_dir)), str(archive_dir))


def test_all_rows_round_trip_and_revisits_refer_to_min_page_id(strained, archive):
    records_df = read_warc_records(strained, archive)
    assert records_df.select("record_id").distinct().count() == len(PAGES)
    assert records_df.filter(sha2("payload", 256) != col("stated_digest")).isEmpty()
    rows = warc.resolve_revisits(
        records_df, html=col("payload").cast("string")
    ).collect()
    assert Counter((row.page_id, row.html) for row in rows) == Counter(
        (page[0], page[2] or "") for page in PAGES
    )
    revisits = Counter(
        (row.page_id, row.refers_to) for row in rows if row.record_type == "revisit"
    )
    assert revisits == Counter([(7, 3), (3, 3), (None, 3)])


def test_bundles_are_valid_zstandard_with_independent_frames(strained, archive):
    index = warc.read_index(strained, str(archive)).collect()
    assert max(Counter((entry.bundle, entry.frame) for entry in index).values()) > 1
    for entry in index:
        compressed = (archive / "bundles" / entry.bundle).read_bytes()
        reader = FrameReader(io.BytesIO(compressed))
        decompressed = (
            zstandard.ZstdDecompressor()
            .stream_reader(compressed, read_across_frames=True)
            .read()
        )
        assert len(reader) <= 3 and decompressed == b"".join(
            map(reader.read, range(len(reader)))
        )
        record = reader.read(entry.frame)[entry.offset :][: entry.length]
        assert re.match(
            rf"WARC/1.1\r\nWARC-Type: \w+\r\nWARC-Record-ID: <{entry.record_id}>\r\n",
            record.decode(),
        )


def test_reads_single_record_via_index(strained, archive):
    [record] = warc.read_records(
        warc.read_index(strained, str(archive)).filter("page_id = 6"), str(archive)
    ).collect()
    assert (record.record_type, record.date, record.payload) == (
        "response",
        "2025-01-02T03:04:05Z",
        FORGED_HEADER_PAYLOAD.encode(),
    )
    assert record.url == "http://a.example/%C3%A9%0D%0AWARC-Type:%20revisit"


def test_ignores_unindexed_bundles_and_raises_on_truncated_bundles(spark, tmp_path):
    warc.write_archive(create_pages_df(spark, PAGES[:1]), str(tmp_path), CAPTURED_AT)
    [bundle] = (tmp_path / "bundles").iterdir()
    # Both files are intentionally truncated.
    (tmp_path / "bundles" / "lost-attempt.warc.zst").write_bytes(
        bundle.read_bytes()[:-5]
    )
    assert len(read_warc_records(spark, tmp_path).collect()) == 1
    bundle.write_bytes(bundle.read_bytes()[:-5])
    with pytest.raises(PythonException, match="no seek table"):
        read_warc_records(spark, tmp_path).collect()


def test_empty_input_writes_empty_archive(spark, tmp_path):
    warc.write_archive(create_pages_df(spark, []), str(tmp_path), CAPTURED_AT)
    assert (
        warc.resolve_revisits(
            read_warc_records(spark, tmp_path), size=length("payload")
        ).collect()
        == []
    )


def test_report_matches_expected_records_and_sql_on_sample_data(spark, sample_dir):
    expected, original_id_by_payload = set(), {}
    for page_id, html in sorted(
        load_sample_rows(spark, sample_dir, "pages", "page_id", "html")
    ):
        payload = (html or "").encode()
        original_id = (
            original_id_by_payload.setdefault(payload, page_id)
            if len(payload) >= 100
            else page_id
        )
        type_and_reference = (
            ("response", None) if original_id == page_id else ("revisit", original_id)
        )
        expected.add(
            (page_id, len(payload), sha256(payload).hexdigest(), *type_and_reference)
        )
    report_df = queries.warc_round_trip(spark, sample_dir)
    assert set(map(tuple, report_df.collect())) == expected
    assert_same_rows(report_df, run_sql(sql.WARC_ROUND_TRIP, sample_dir))


def test_report_matches_sql_on_pages_with_revisits(spark, tmp_path):
    pages = [(page_id, url, html) for page_id, (_, url, html) in enumerate(PAGES)]
    spark.createDataFrame(pages, "page_id long, url string, html string").write.parquet(
        f"{tmp_path}/pages.parquet"
    )
    assert_same_rows(
        queries.warc_round_trip(spark, str(tmp_path)),
        run_sql(sql.WARC_ROUND_TRIP, tmp_path),
    )
