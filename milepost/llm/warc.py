"""Write web pages to WARC archives and read archives in parallel using byte-range splits."""

from __future__ import annotations

import base64
import hashlib
import re
import string
import uuid
from collections.abc import Iterator
from datetime import UTC, datetime
from functools import partial
from itertools import chain
from urllib.parse import quote

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    lit,
    octet_length,
    sequence,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from milepost.functions.values import digest
from milepost.llm import files
from milepost.llm.texts import SLICE_BYTES, iter_text_slices
from milepost.llm.warc_format import (
    WarcReader,
    WarcRecord,
    compress_record,
    format_header,
    split_header,
)
from milepost.llm.workers import map_batches
from milepost.operators.joins import salted_join
from milepost.operators.skew import find_hot_keys
from milepost.sources.scratch import materialize, materialize_with_metrics

MIN_REVISIT_BYTES = 1000
SPLIT_BYTES = 32 << 20

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_RECORD_SCHEMA = pa.schema(
    {
        "file": pa.string(),
        "offset": pa.int64(),
        "length": pa.int64(),
        "headers": pa.map_(pa.string(), pa.string()),
        "http_headers": pa.map_(pa.string(), pa.string()),
        "declared_digest": pa.string(),
        "payload": pa.binary(),
    }
)


def write_warc(
    pages_df: DataFrame,
    folder: str,
    min_revisit_bytes: int = MIN_REVISIT_BYTES,
    fetched_at: datetime | None = None,
) -> DataFrame:
    """Write one WARC record per (``page_id``, ``url``, ``html``) row to a new directory.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the highest id is
    written as a response, and its duplicates as revisit records with no payload. Smaller pages
    are always responses. Returns the ``file`` and ``n_records`` of each archive.

    Null html becomes an empty payload, and a null or empty URL becomes ``about:blank``. Null ids
    rank lowest. Duplicate rows each get a record, and rows tied for the highest id are all
    responses. Other columns are ignored. Empty input produces an empty directory.
    """
    uri = files.create_directory(pages_df.sparkSession, folder)
    date = (
        (fetched_at or datetime.now(UTC)).astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    payload = coalesce("html", lit("")).cast("binary").alias("payload")
    pages_df = _mark_revisits(
        pages_df.select("page_id", "url", payload), min_revisit_bytes
    )
    write_partition = partial(_write_archive, uri, date)
    return materialize(
        map_batches(pages_df, write_partition, "file string, n_records bigint"),
        "archives",
    )


def read_warc(
    spark: SparkSession, path: str, split_bytes: int = SPLIT_BYTES
) -> DataFrame:
    """Read the ``.warc.gz`` files at ``path``, returning one row per record.

    Each task scans a split of ``split_bytes`` for gzip members and reads the records starting in
    it. ``payload`` is the body for HTTP messages and the whole block otherwise. For revisits it
    is null, and ``payload_bytes`` and ``payload_digest`` (SHA-1) come from the headers.
    Corrupt byte ranges are returned as rows with ``record_type`` set to ``damaged``.
    """
    files_df = spark.read.load(path, "binaryFile", pathGlobFilter="*.warc.gz").filter(
        "length > 0"
    )
    split_starts = sequence(lit(0).cast("long"), col("length") - 1, lit(split_bytes))
    splits_df = files.repartition_work_items(
        files_df.select("path", explode(split_starts).alias("start"))
    )
    records_df = map_batches(
        splits_df, partial(_read_splits, split_bytes), from_arrow_schema(_RECORD_SCHEMA)
    )

    headers = col("headers")
    declared_bytes = col("http_headers")["content-length"].try_cast("long")
    return records_df.select(
        "file",
        "offset",
        "length",
        when(headers.isNull(), "damaged")
        .otherwise(headers["warc-type"])
        .alias("record_type"),
        headers["warc-target-uri"].alias("url"),
        headers["page-id"].try_cast("long").alias("page_id"),
        headers["refers-to-page-id"].try_cast("long").alias("refers_to"),
        coalesce(octet_length("payload"), declared_bytes).alias("payload_bytes"),
        coalesce(F.sha1("payload"), "declared_digest").alias("payload_digest"),
        "headers",
        "http_headers",
        "payload",
    )


def _mark_revisits(pages_df: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Add ``refers_to``, the id of the canonical page for each duplicate payload.

    Only ids and digests are aggregated, and only digests with duplicates are joined back.
    Payloads are compared by SHA-256 because real web content includes SHA-1 collisions.
    """
    hashed_df = pages_df.withColumn("digest", digest("payload"))
    is_large = (octet_length("payload") >= min_revisit_bytes).alias("is_large")
    digests_df, metrics = materialize_with_metrics(
        hashed_df.select("page_id", "digest", is_large), "digests"
    )
    by_digest = digests_df.filter("is_large").groupBy("digest")
    canonical_df = by_digest.agg(
        F.max("page_id").alias("original"), count("*").alias("copies")
    )
    canonical_df = materialize(
        canonical_df.filter("copies > 1").drop("copies"), "originals"
    )

    hot_keys = find_hot_keys(digests_df, ["digest"], metrics["rows"])
    joined_df = salted_join(
        hashed_df, canonical_df, ["digest"], "left", hot_keys, has_copies=True
    )
    refers_to = when(~col("original").eqNullSafe(col("page_id")), col("original"))
    return joined_df.select("page_id", "url", "payload", refers_to.alias("refers_to"))


def _write_archive(
    folder: str, date: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    pages = (
        page
        for batch in batches
        for row_slice in iter_text_slices(batch["payload"])
        for page in batch[row_slice].to_pylist()
    )
    if first_page := next(pages, None):
        uri = f"{folder}/pages-{TaskContext.get().partitionId():06d}.warc.gz"
        n_records = 0
        with files.create(uri) as file:
            for page in chain([first_page], pages):
                file.write(_build_page_record(date, **page))
                n_records += 1
        yield pa.record_batch({"file": [uri], "n_records": [n_records]})


def _build_page_record(
    date: str,
    page_id: int | None,
    url: str | None,
    payload: bytes,
    refers_to: int | None,
) -> bytes:
    sha1 = base64.b32encode(hashlib.sha1(payload).digest()).decode()

    def make_record_id(page_id: int | None) -> str:
        return f"<{uuid.uuid5(uuid.NAMESPACE_OID, f'{page_id}/{sha1}').urn}>"

    fields = {
        "WARC-Type": "response",
        "WARC-Record-ID": make_record_id(page_id),
        "WARC-Date": date,
        "WARC-Target-URI": quote(url or "about:blank", safe=string.punctuation),
        "WARC-Payload-Digest": f"sha1:{sha1}",
        "Content-Type": "application/http; msgtype=response",
        "Page-ID": page_id,
    }
    http_fields = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": len(payload),
    }
    http_header = format_header("HTTP/1.1 200 OK", http_fields)
    if refers_to is None:
        return compress_record(fields, http_header + payload)
    revisit_fields = {
        "WARC-Type": "revisit",
        "WARC-Profile": _REVISIT_PROFILE,
        "WARC-Refers-To": make_record_id(refers_to),
        "WARC-Refers-To-Date": date,
        "Refers-To-Page-ID": refers_to,
    }
    return compress_record(fields | revisit_fields, http_header)


def _read_splits(
    split_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    rows, buffered_bytes = [], 0
    for split in chain.from_iterable(batch.to_pylist() for batch in batches):
        with files.open_file(split["path"]) as file:
            for record in WarcReader(file).records(
                split["start"], split["start"] + split_bytes
            ):
                rows.append(_record_to_row(split["path"], record))
                buffered_bytes += len(record.block) + record.end - record.offset
                if buffered_bytes >= SLICE_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)
                    rows, buffered_bytes = [], 0
    yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)


def _record_to_row(path: str, record: WarcRecord) -> dict:
    row = {"file": path, "offset": record.offset, "length": record.end - record.offset}
    if (fields := record.fields) is None:
        return row
    is_http = fields.get("content-type", "").startswith("application/http")
    http_headers, payload = (
        split_header(record.block) if is_http else (None, record.block)
    )
    return row | {
        "headers": fields,
        "http_headers": http_headers,
        "declared_digest": _sha1_as_hex(fields.get("warc-payload-digest", "")),
        "payload": None if fields.get("warc-type") == "revisit" else payload,
    }


def _sha1_as_hex(digest_header: str) -> str | None:
    """Normalize a SHA-1 digest header to hex, since crawlers use either Base32 or hex."""
    if match := re.fullmatch(
        r"SHA1:(?:([A-Z2-7]{32})|([0-9A-F]{40}))", digest_header.upper()
    ):
        return base64.b32decode(match[1]).hex() if match[1] else match[2].lower()
    return None
