"""Write web pages to WARC archives, and read archives sequentially with integrity checks.

Tasks stream archives through Arrow filesystems, so memory usage is independent of file size.
"""

import io
import uuid
from collections.abc import Iterator
from datetime import datetime, timezone
from itertools import chain
from urllib.parse import quote, unquote, urlsplit

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    length,
    lit,
    sha2,
    struct,
    substring_index,
    try_element_at,
    unhex,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from leadwise.errors import InputError
from leadwise.llm.arrays import blocks
from leadwise.llm.tables import (
    broadcast_if_small,
    bytes_or_empty,
    skew_safe_left_join,
    text_or_empty,
)
from leadwise.llm.warc_records import (
    HEADER_TERMINATOR,
    encode_record,
    read_records,
    sha1_digest,
)
from leadwise.session import shuffle_partitions
from leadwise.sources.files import Location
from leadwise.sources.scratch import materialize

BLOCK_BYTES = 4 << 20
RECORD_SCHEMA = (
    "path string, offset long, stored_bytes long, status string, "
    "headers map<string, string>, http_head string, payload binary, payload_bytes long"
)
# The standard WARC profile for a revisit record with an unchanged payload.
IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
# Characters that are not percent-encoded in a URI (RFC 3986).
URI_SAFE_CHARS = ":/?#[]@!$&'()*+,;=%"
HTTP_HEADER_TEMPLATE = (
    b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d"
)


def _resolve_filesystem(path: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Hadoop-style path to an Arrow filesystem and a path within it."""
    parts = urlsplit(quote(path, safe=":/@"))
    if parts.scheme in ("", "file"):
        return fs.LocalFileSystem(), unquote(parts.path)
    scheme = "s3" if parts.scheme == "s3a" else parts.scheme
    return fs.FileSystem.from_uri(parts._replace(scheme=scheme).geturl())


def _find_revisits(pages: DataFrame, min_bytes: int) -> DataFrame:
    """Find pages with duplicate payloads and map each to its original, the lowest-ID page."""
    eligible = pages.where(
        col("page_id").isNotNull() & (length("payload") >= min_bytes)
    )
    digests = materialize(eligible.drop("payload"), "payload-digests")
    originals = (
        digests.groupBy("content")
        .agg(
            F.min(struct("page_id", "url")).alias("first"),
            F.max("page_id").alias("last_id"),
        )
        .where("first.page_id < last_id")
        .selectExpr(
            "content", "first.page_id AS original_id", "first.url AS original_url"
        )
    )
    joined = skew_safe_left_join(
        digests, materialize(originals, "originals"), "content", "page_id"
    )
    return materialize(
        joined.where("page_id > original_id").drop("url").distinct(), "revisits"
    )


def _encode_page_record(
    page: dict, crawl_id: uuid.UUID, date: str, compression_level: int
) -> bytes:
    def make_record_id(page_id: int | None) -> str:
        return f"<{(uuid.uuid4() if page_id is None else uuid.uuid5(crawl_id, str(page_id))).urn}>"

    def encode_uri(url: str | None) -> str:
        return quote(url or "about:blank", safe=URI_SAFE_CHARS)

    payload = page["payload"]
    http_header = HTTP_HEADER_TEMPLATE % len(payload) + HEADER_TERMINATOR
    headers = {
        "WARC-Type": "response",
        "WARC-Record-ID": make_record_id(page["page_id"]),
        "WARC-Date": date,
        "WARC-Target-URI": encode_uri(page["url"]),
        "WARC-Payload-Digest": sha1_digest(payload),
        "Page-ID": page["page_id"],
        "Content-Type": "application/http; msgtype=response",
    }
    if page["original_id"] is None:
        return encode_record(headers, http_header + payload, compression_level)
    headers |= {
        "WARC-Type": "revisit",
        "WARC-Profile": IDENTICAL_PAYLOAD_PROFILE,
        "WARC-Refers-To": make_record_id(page["original_id"]),
        "WARC-Refers-To-Target-URI": encode_uri(page["original_url"]),
        "WARC-Refers-To-Date": date,
    }
    return encode_record(headers, http_header, compression_level)


def write_archives(
    pages: DataFrame,
    output_dir: str,
    revisit_from_bytes: int = 0,
    captured_at: datetime | None = None,
    compression_level: int = 1,
) -> DataFrame:
    """Write a record per page (`page_id`, `url`, `html`) and return a manifest (`path`, `records`).

    Payloads of at least `revisit_from_bytes` are deduplicated: the page with the lowest ID becomes
    a response record and the others become revisits of it. The ID is stored in the `Page-ID`
    header. Null HTML is written as an empty payload, a null URL as `about:blank`, and a page with
    a null ID always as a response. Duplicate rows are each written, other columns are ignored, and
    empty input produces no archives.

    `output_dir` must be new or empty. Each task writes to a hidden temporary file and renames it on
    completion, so failed or retried tasks leave no partial or duplicate archives.
    """
    if Location(pages.sparkSession, output_dir).names():
        raise InputError(f"{output_dir} is not empty")
    crawl_id = uuid.uuid4()
    date = (
        f"{(captured_at or datetime.now()).astimezone(timezone.utc):%Y-%m-%dT%H:%M:%SZ}"
    )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        page_blocks = blocks(batches, "payload", BLOCK_BYTES)
        if (first_block := next(page_blocks, None)) is None:
            return
        filename = f"pages-{TaskContext.get().partitionId():06d}.warc.gz"
        filesystem, directory = _resolve_filesystem(output_dir)
        filesystem.create_dir(directory)
        temp_path = f"{directory}/.{uuid.uuid4().hex}.open"
        record_count = 0
        with filesystem.open_output_stream(temp_path, None, BLOCK_BYTES) as archive:
            for block in chain([first_block], page_blocks):
                record_count += len(block)
                for page in block.to_pylist():
                    archive.write(
                        _encode_page_record(page, crawl_id, date, compression_level)
                    )
        filesystem.move(temp_path, f"{directory}/{filename}")
        yield pa.record_batch(
            {"path": [f"{output_dir}/{filename}"], "records": [record_count]}
        )

    payload = bytes_or_empty("html")
    pages = pages.select(
        col("page_id").cast("long"),
        text_or_empty("url").alias("url"),
        payload.alias("payload"),
        unhex(sha2(payload, 256)).alias("content"),
    )
    revisits = broadcast_if_small(_find_revisits(pages, revisit_from_bytes))
    pages_to_write = pages.join(revisits, ["page_id", "content"], "left").drop(
        "content"
    )
    return materialize(
        pages_to_write.mapInArrow(write_partition, "path string, records long"),
        "archives",
    )


def list_archives(spark: SparkSession, directory: str) -> DataFrame:
    """Recursively list the `path` of every `.warc.gz` file under a directory."""
    files = spark.read.load(
        directory, "binaryFile", pathGlobFilter="*.warc.gz", recursiveFileLookup=True
    )
    return files.select("path")


def header(name: str) -> Column:
    """Return the value of a record's header field, or null if it is missing."""
    return try_element_at("headers", lit(name.lower()))


def read_archives(archives: DataFrame, max_record_bytes: int = 1 << 28) -> DataFrame:
    """Read each listed archive (`path`) sequentially and return one row per record.

    Each gzip member is decompressed in chunks, framed by its `Content-Length`, and verified against
    its block and payload digests. `status` is `ok` or an error code: `bad_gzip`, `truncated`,
    `bad_header`, `bad_length`, `bad_block_digest` or `bad_payload_digest`. Reading resumes at the
    next member after an error, so the rows' `offset` and `stored_bytes` cover every byte of a file.

    Records larger than `max_record_bytes` uncompressed are verified in the same way. Valid ones get
    the status `too_large`: the row has the headers and `payload_bytes`, but a null `payload`.
    """
    schema = to_arrow_schema(StructType.fromDDL(RECORD_SCHEMA))

    def read_file(path: str) -> Iterator[pa.RecordBatch]:
        filesystem, file_path = _resolve_filesystem(path)
        rows, buffered_bytes = [], 0
        with io.BufferedReader(
            filesystem.open_input_file(file_path), BLOCK_BYTES
        ) as archive:
            for record in read_records(archive, max_record_bytes):
                rows.append({"path": path, **record})
                buffered_bytes += record["stored_bytes"] + len(
                    record.get("payload", b"")
                )
                if buffered_bytes >= BLOCK_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, schema)
                    rows, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(rows, schema)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path in batch["path"].drop_null().to_pylist():
                yield from read_file(path)

    paths = archives.select("path").repartition(
        shuffle_partitions(archives.sparkSession)
    )
    return paths.mapInArrow(read_partition, RECORD_SCHEMA).withColumns(
        {
            "record_type": header("WARC-Type"),
            "record_id": header("WARC-Record-ID"),
            "url": header("WARC-Target-URI"),
        }
    )


def index_pages(records: DataFrame) -> DataFrame:
    """Index each record's payload size and digest, resolving revisits to the referenced response.

    `refers_to` is that response's page ID. A revisit gets the status `unresolved` if it references
    no valid response or their digests differ. Valid records are `ok` regardless of size.
    """
    entries = records.select(
        header("Page-ID").try_cast("long").alias("page_id"),
        col("payload_bytes").alias("own_bytes"),
        substring_index(header("WARC-Payload-Digest"), ":", -1).alias("payload_digest"),
        coalesce(header("WARC-Refers-To"), "record_id").alias("holder"),
        "record_type",
        when(col("status") == "too_large", "ok")
        .otherwise(col("status"))
        .alias("status"),
    )
    entries = materialize(entries, "archive-index")
    is_revisit = col("record_type") == "revisit"
    responses = (
        entries.where("record_type = 'response' AND status = 'ok'")
        .join(
            entries.where(is_revisit).select("holder").distinct(), "holder", "left_semi"
        )
        .groupBy(concat("holder", "payload_digest").alias("payload_key"))
        .agg(
            F.min("page_id").alias("response_id"),
            F.max("own_bytes").alias("full_bytes"),
        )
    )
    keyed = entries.withColumn("payload_key", concat("holder", "payload_digest"))
    resolved = skew_safe_left_join(
        keyed, materialize(responses, "responses"), "payload_key", "page_id"
    )
    is_unresolved = is_revisit & col("full_bytes").isNull()
    payload_bytes = when(is_revisit, col("full_bytes")).otherwise(col("own_bytes"))
    return resolved.select(
        "page_id",
        payload_bytes.alias("payload_bytes"),
        "payload_digest",
        "record_type",
        when(is_revisit, col("response_id")).alias("refers_to"),
        when(is_unresolved, "unresolved").otherwise(col("status")).alias("status"),
    )
