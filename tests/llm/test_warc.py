from __future__ import annotations

import gzip
import hashlib
import random

import pyarrow as pa
import pytest

from milepost.llm.queries import archived_pages, get_reference_sql
from milepost.llm.warc import read_warc, write_warc
from milepost.llm.warc_format import WarcReader, compress_record
from tests.llm.samples import LONG_TEXT, prose, with_extra_columns
from tests.support import assert_same_rows, frame, run_sql, sample_data_dir

PAGES_SCHEMA = "page_id bigint, url string, html string"


def resource(block: bytes) -> bytes:
    return compress_record({"WARC-Type": "resource"}, block)


def read_in_splits(content: bytes, split_bytes: int) -> list:
    starts = range(0, len(content), split_bytes)
    splits = (
        WarcReader(pa.BufferReader(content)).records(s, s + split_bytes) for s in starts
    )
    return [record for records in splits for record in records]


@pytest.mark.parametrize("split_bytes", [40_000, 1 << 25])
def test_pages_round_trip_with_duplicates_as_revisits(
    spark, tmp_path, as_if_large, split_bytes
):
    large_html = "é" * 500
    small_html = "x" * 999
    warc_like_html = "\r\n\r\nWARC/1.1\r\nContent-Length: 1\r\n\r\n"
    pages = [
        *(
            (page_id, "http://a.example/", large_html, 9)
            for page_id in (None, 1, 2, 3, 3)
        ),
        *[(9, "http://a.example/é x\r\nPage-ID: 77", large_html, None)] * 2,
        (10, None, small_html, None),
        (11, "", small_html, None),
        (12, "u", None, None),
        (13, "u", warc_like_html, None),
        (None, "u", LONG_TEXT, None),
    ]
    pages_df = with_extra_columns(
        frame(spark, PAGES_SCHEMA, pages), "payload", "digest", "refers_to"
    )
    output_dir = str(tmp_path / "with space")
    assert sum(
        row.n_records for row in write_warc(pages_df, output_dir).collect()
    ) == len(pages)

    def build_expected_row(page_id, _, html, refers_to):
        payload = (html or "").encode()
        type_and_payload = ("revisit", None) if refers_to else ("response", payload)
        return (
            page_id,
            refers_to,
            len(payload),
            hashlib.sha1(payload).hexdigest(),
            *type_and_payload,
        )

    records = read_warc(spark, output_dir, split_bytes).toArrow()
    columns = [
        "page_id",
        "refers_to",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "payload",
    ]
    assert_same_rows(
        records.select(columns), [build_expected_row(*page) for page in pages]
    )

    rows_by_id = {
        row["page_id"]: row for row in records.to_pylist(maps_as_pydicts="strict")
    }
    assert rows_by_id[9]["url"] == "http://a.example/%C3%A9%20x%0D%0APage-ID:%2077"
    assert rows_by_id[10]["url"] == rows_by_id[11]["url"] == "about:blank"
    assert (
        rows_by_id[1]["headers"]["warc-refers-to"]
        == rows_by_id[9]["headers"]["warc-record-id"]
    )


def test_archive_is_valid_gzip_and_is_never_overwritten(spark, tmp_path):
    pages_df = frame(spark, PAGES_SCHEMA, [(1, "http://a.example/", "<p>hi")])
    write_warc(pages_df, str(tmp_path / "out"))
    (archive_path,) = (tmp_path / "out").iterdir()
    content = gzip.decompress(archive_path.read_bytes())
    assert content.startswith(b"WARC/1.1\r\nWARC-Type: response\r\n")
    assert content.endswith(b"Content-Length: 5\r\n\r\n<p>hi\r\n\r\n")
    with pytest.raises(FileExistsError):
        write_warc(pages_df, str(tmp_path / "out"))


def test_empty_input_writes_no_records(spark, tmp_path):
    write_warc(frame(spark, PAGES_SCHEMA, []), str(tmp_path / "out"))
    assert read_warc(spark, str(tmp_path / "out")).count() == 0


@pytest.mark.parametrize("split_bytes", [1, 2, 97, 10_000])
def test_each_record_is_read_by_exactly_one_split(split_bytes):
    blocks = [prose(seed, seed * 3).encode() for seed in range(12)]
    records = read_in_splits(b"".join(map(resource, blocks)), split_bytes)
    assert [record.block for record in records] == blocks


@pytest.mark.parametrize("split_bytes", [900, 7001, 70_000])
def test_records_nested_in_payload_are_not_parsed(split_bytes):
    nested_records = [
        resource(random.Random(seed).randbytes(3000)) for seed in range(50)
    ]
    blocks = [
        b"first",
        b"".join(nested_records),
        b"\x1f\x8b\x08" * 50,
        nested_records[0],
    ]
    content = b"".join(
        gzip.compress(gzip.decompress(resource(b)), compresslevel=0) for b in blocks
    )
    assert sum(record in content for record in nested_records) > 20
    assert [record.block for record in read_in_splits(content, split_bytes)] == blocks


def test_corruption_is_reported_consistently_across_split_sizes(spark, tmp_path):
    # Deliberately corrupt two gzip members: remove the middle of one and truncate the last.
    members = [resource(random.Random(seed).randbytes(5000)) for seed in range(60)]
    members[20], members[-1] = members[20][:50] + members[20][-50:], members[-1][:-9]
    content = b"".join(members)
    unsplit_records = read_in_splits(content, len(content))
    assert [i for i, record in enumerate(unsplit_records) if record.fields is None] == [
        20,
        59,
    ]
    assert (
        read_in_splits(content, 3333)
        == read_in_splits(content, 80_000)
        == unsplit_records
    )

    (tmp_path / "broken.warc.gz").write_bytes(content)
    type_counts_df = (
        read_warc(spark, str(tmp_path), 80_000).groupBy("record_type").count()
    )
    assert_same_rows(type_counts_df, [("resource", 58), ("damaged", 2)])


def test_query_matches_reference_sql(spark):
    data_dir = sample_data_dir("sf0.01")
    assert_same_rows(
        archived_pages(spark, data_dir),
        run_sql(get_reference_sql("archived_pages"), data_dir),
    )
