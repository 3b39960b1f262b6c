"""Read and write web pages as directories of ``.warc.gz`` archives.

Each task streams whole archives, so the directory must be on a filesystem that is shared by all
executors and supported by Arrow: a mounted filesystem, HDFS, S3, GCS or Azure.
"""

import io
import re
import uuid
from collections.abc import Iterator
from datetime import datetime, timezone
from functools import partial
from itertools import chain
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    length,
    lit,
    sha1,
    struct,
    substring_index,
    try_element_at,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from rampline.llm.arrays import iter_block_slices
from rampline.llm.warc_records import (
    MAX_RECORD_BYTES,
    format_digest,
    serialize_record,
    read_records,
)
from rampline.operators.skew import lookup
from rampline.scratch import hadoop_path, materialize_to_table

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

_BLOCK_BYTES = 4 * 2**20
_BUFFER_BYTES = 2**16
_MANIFEST_SCHEMA = "path string, n_records long, n_bytes long"
_RECORDS_SCHEMA = (
    "path string, offset long, length long, headers map<string, string>, payload binary, "
    "error string"
)


def _resolve_filesystem(uri: str) -> tuple[FileSystem, str]:
    return FileSystem.from_uri(re.sub("^s3a:", "s3:", uri))


def _target_uri(page: dict) -> str:
    """Return the page URL, percent-encoding any characters that could break a header line."""
    url = page["url"] or f"urn:page:{page['page_id']}"
    return re.sub(r"[\x00-\x20\x7f\s]", lambda match: quote(match[0]), url)


def _record_id(page: dict, date: str) -> str:
    name = f"{page['page_id']} {page['sha1']} {date} {page['url']}"
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, name).urn}>"


def _serialize_page(
    page: dict, payload: bytes, size: int, original: dict | None, date: str
) -> bytes:
    headers = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": _record_id(page, date),
        "WARC-Date": date,
        "WARC-Target-URI": _target_uri(page),
        "WARC-Payload-Digest": format_digest(bytes.fromhex(page["sha1"])),
        "WARC-Page-ID": page["page_id"],
        "Content-Type": "application/http; msgtype=response",
    }
    if original:
        headers |= {
            "WARC-Profile": REVISIT_PROFILE,
            "WARC-Refers-To": _record_id(original, date),
            "WARC-Refers-To-Target-URI": _target_uri(original),
            "WARC-Refers-To-Date": date,
        }
    http_header = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {size}"
    return serialize_record(headers, f"{http_header}\r\n\r\n".encode() + payload)


def _write_archive(
    folder: str, date: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Write a partition to a hidden temporary file and rename it, making retries idempotent."""
    first_batch = next(batches, None)
    if first_batch is None:
        return
    fs, directory = _resolve_filesystem(folder)
    filename = f"pages-{TaskContext.get().partitionId():06d}.warc.gz"
    temp_path = f"{directory}/.{filename}.{uuid.uuid4().hex}.open"
    n_records = n_bytes = 0
    with fs.open_output_stream(
        temp_path, compression=None, buffer_size=_BUFFER_BYTES
    ) as out:
        for batch in chain([first_batch], batches):
            for rows in iter_block_slices(batch["payload"], _BLOCK_BYTES):
                for row in batch[rows].to_pylist():
                    n_bytes += out.write(_serialize_page(**row, date=date))
                    n_records += 1
    fs.move(temp_path, f"{directory}/{filename}")
    yield pa.record_batch(
        {
            "path": [f"{folder}/{filename}"],
            "n_records": [n_records],
            "n_bytes": [n_bytes],
        }
    )


def _find_revisits(pages: DataFrame, min_bytes: int) -> DataFrame:
    """Return (page, original) for pages that duplicate the payload of a page with a smaller id."""
    digests = materialize_to_table(
        pages.where(col("size") >= min_bytes).select("page", "page.sha1")
    )
    originals = (
        digests.groupBy("sha1")
        .agg(
            F.min(when(col("page.page_id").isNotNull(), col("page"))).alias("original"),
            count("*").alias("copies"),
        )
        .where(col("original").isNotNull() & (col("copies") > 1))
    )
    with_originals = lookup(digests, originals, ["sha1"], spread_by="page")
    is_duplicate = ~col("page.page_id").eqNullSafe(col("original.page_id"))
    revisits = with_originals.where(col("original").isNotNull() & is_duplicate)
    return materialize_to_table(revisits.select("page", "original").distinct())


def write_warc(
    pages: DataFrame,
    folder: str,
    min_revisit_bytes: int = 0,
    captured_at: datetime | None = None,
) -> DataFrame:
    """Write (page_id, url, html) rows to a new or empty directory and return the archive manifest.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: pages with the smallest
    page_id become response records, and the rest become revisit records with no payload. Null html
    is written as an empty payload, and a null url as ``urn:page:<page_id>``. A page with a null id
    can be a revisit but never the target of one. Duplicate rows produce duplicate records, and
    empty input produces no archives. Other columns are ignored. A payload over 1 GiB or a url over
    16 MiB fails the job with an error that includes the page's url.
    """
    fs, output_path = hadoop_path(pages.sparkSession, folder)
    if fs.exists(output_path) and len(fs.listStatus(output_path)):
        raise FileExistsError(f"{folder} is not empty")
    fs.mkdirs(output_path)
    uri = fs.makeQualified(output_path).toUri().toASCIIString()
    date = (
        (captured_at or datetime.now())
        .astimezone(timezone.utc)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )

    payload = coalesce(col("html").cast("binary"), lit(b""))
    page = struct(
        col("page_id").cast("long").alias("page_id"),
        col("url").cast("string").alias("url"),
        sha1(payload).alias("sha1"),
    )
    keyed_pages = pages.select(page, payload, length(payload)).toDF(
        "page", "payload", "size"
    )
    records = keyed_pages.join(
        _find_revisits(keyed_pages, min_revisit_bytes), "page", "left"
    ).withColumn(
        "payload", when(col("original").isNull(), col("payload")).otherwise(lit(b""))
    )
    return materialize_to_table(
        records.mapInArrow(partial(_write_archive, uri, date), _MANIFEST_SCHEMA)
    )


def _read_archives(
    schema: pa.Schema, max_record_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    rows, buffered_bytes = [], 0
    for uri in chain.from_iterable(batch["file_path"].to_pylist() for batch in batches):
        fs, path = _resolve_filesystem(uri)
        with io.BufferedReader(fs.open_input_file(path), _BUFFER_BYTES) as archive:
            for record in read_records(archive, max_record_bytes):
                rows.append({"path": uri, **vars(record)})
                buffered_bytes += record.length + len(record.payload or b"")
                if buffered_bytes >= _BLOCK_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, schema)
                    rows, buffered_bytes = [], 0
    yield pa.RecordBatch.from_pylist(rows, schema)


def read_warc(
    spark: SparkSession, folder: str, max_record_bytes: int = MAX_RECORD_BYTES
) -> DataFrame:
    """Read the archives in ``folder`` as one row per record, validating framing and digests.

    The columns are path, offset, length, headers, payload and error, plus record_type, record_id,
    page_id, url, payload_digest and refers_to (a record id) extracted from the headers. Corrupt
    records are returned as rows with an ``error`` and do not affect other records.
    """
    archive_files = spark.read.load(folder, "binaryFile", pathGlobFilter="*.warc.gz")
    schema = StructType.fromDDL(_RECORDS_SCHEMA)
    read_partition = partial(_read_archives, to_arrow_schema(schema), max_record_bytes)

    def get_header(name: str):
        return try_element_at("headers", lit(f"warc-{name}"))

    return (
        archive_files.select("_metadata.file_path")
        .mapInArrow(read_partition, schema)
        .withColumns(
            {
                "record_type": get_header("type"),
                "record_id": get_header("record-id"),
                "page_id": get_header("page-id").try_cast("long"),
                "url": get_header("target-uri"),
                "payload_digest": substring_index(
                    get_header("payload-digest"), ":", -1
                ),
                "refers_to": get_header("refers-to"),
            }
        )
    )


def index_pages(records: DataFrame) -> DataFrame:
    """Build a page index with one row per response, revisit or corrupt record from ``read_warc``.

    The columns are page_id, payload_bytes, payload_digest, record_type, refers_to and error. For a
    revisit, the payload size and ``refers_to`` (here a page_id) come from the referenced response;
    both are null if that response is missing from ``records``.
    """
    is_page = col("record_type").isin("response", "revisit")
    record_metadata = materialize_to_table(
        records.where(is_page | col("error").isNotNull()).select(
            "page_id",
            "payload_digest",
            "record_type",
            "error",
            coalesce("refers_to", "record_id").alias("holder"),
            length("payload").cast("long").alias("size"),
        )
    )
    is_revisit = col("record_type") == "revisit"
    responses = (
        record_metadata.where(~is_revisit)
        .groupBy("holder")
        .agg(F.min("page_id").alias("original"), F.max("size").alias("payload_bytes"))
    )
    return lookup(record_metadata, responses, ["holder"], spread_by="page_id").select(
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        when(is_revisit, col("original")).alias("refers_to"),
        "error",
    )
