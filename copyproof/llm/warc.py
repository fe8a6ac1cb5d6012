"""Write web pages as WARC archives, and read archives in one sequential pass per file.

Tasks stream the files through Arrow filesystems, so a folder may be on a shared disk, HDFS or an
object store. Each archive is written to a temporary file and renamed when complete, and only task
attempts that Spark commits are recorded in the folder's ``manifest``. Readers follow the manifest,
so orphan files from lost executors are never read.
"""

import hashlib
import re
import uuid
from collections.abc import Iterator
from datetime import UTC, datetime
from functools import partial
from itertools import chain
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from copyproof.functions.sql import exprs
from copyproof.llm.corpus import make_importable, materialize
from copyproof.llm.warc_records import (
    CorruptArchiveError,
    Record,
    compress_record,
    format_digest,
    parse_digest,
    read_records,
)
from copyproof.operators.joins import lookup
from copyproof.sources.filesystem import Location

MIN_REVISIT_BYTES = 1000

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_UNSAFE_IN_URI = re.compile(r"[\x00-\x20\x7f]")
_BATCH_BYTES = 2**22
_MAX_BATCH_ROWS = 256
_RECORD_SCHEMA = pa.schema(
    {
        "page_id": pa.int64(),
        "url": pa.string(),
        "record_type": pa.string(),
        "refers_to": pa.int64(),
        "payload": pa.binary(),
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
        "archive": pa.string(),
        "offset": pa.int64(),
    }
)


def write_warc(
    pages: DataFrame,
    folder: str,
    *,
    min_revisit_bytes: int = MIN_REVISIT_BYTES,
    archive_bytes: int = 2**28,
    compression_level: int = 3,
    captured_at: datetime | None = None,
) -> None:
    """Write one WARC record per row of ``page_id``, ``url`` and ``html`` to a new folder.

    The payload is the UTF-8 encoded HTML, or empty for null. Identical payloads of at least
    ``min_revisit_bytes`` are deduplicated: the row with the largest id becomes a response record
    and the rest become revisit records. Rows tied for the largest id are all responses, and null
    ids rank lowest. A null or empty URL is written as ``about:blank``. Spaces and control
    characters in URLs are percent-encoded.
    """
    spark = pages.sparkSession
    folder = Location(spark, folder).qualified
    if Location(spark, folder).exists():
        raise FileExistsError(folder)
    make_importable(spark)
    payloads = pages.selectExpr(
        "CAST(page_id AS BIGINT) AS page_id",
        "CAST(url AS STRING) AS url",
        "CAST(coalesce(CAST(html AS STRING), '') AS BINARY) AS payload",
    ).withColumn("content", F.unhex(F.sha2("payload", 256)))
    responses = materialize(
        payloads.where(F.length("payload") >= min_revisit_bytes)
        .groupBy("content")
        .agg(*exprs("max(page_id) AS response_id", "count(1) AS copies"))
        .where("copies > 1")
    )
    records = lookup(
        payloads,
        responses.rows,
        ["content"],
        "left",
        fits_broadcast=responses.fits_broadcast,
    ).selectExpr(
        "page_id", "url", "payload", "nullif(response_id, page_id) AS refers_to"
    )
    date = f"{(captured_at or datetime.now(UTC)).astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"
    write = partial(
        _write_archives,
        folder=folder,
        limit=archive_bytes,
        date=date,
        level=compression_level,
    )
    records.mapInArrow(write, "name string, n_records long").write.parquet(
        f"{folder}/manifest"
    )
    responses.discard()


def read_warc(spark: SparkSession, folder: str) -> DataFrame:
    """Read the archives in a folder's manifest, or all ``*.warc.gz`` files if there is no manifest.

    A revisit record has a null ``payload`` but keeps the original's ``payload_bytes`` and hex
    ``payload_digest``. ``page_id`` and ``refers_to`` are null in third-party archives.
    A digest, length or record count mismatch fails the job with an error naming the file.
    """
    make_importable(spark)
    folder = Location(spark, folder).qualified
    if Location(spark, f"{folder}/manifest").exists():
        manifest = spark.read.parquet(f"{folder}/manifest")
        archives = manifest.select(
            F.concat(F.lit(f"{folder}/"), "name").alias("path"), "n_records"
        )
    else:
        files = spark.read.format("binaryFile").load(
            folder, pathGlobFilter="*.warc.gz", recursiveFileLookup=True
        )
        archives = files.select("path", F.lit(None).cast("long").alias("n_records"))
    repartitioned = archives.repartitionByRange(max(1, archives.count()), "path")
    return repartitioned.mapInArrow(_read_archives, from_arrow_schema(_RECORD_SCHEMA))


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Fill each revisit's payload from the matching response, or leave it null if there is none."""
    materialized = materialize(records).rows
    is_revisit = F.col("record_type").eqNullSafe("revisit")
    revisits = materialized.where(is_revisit).drop("payload")
    originals = (
        materialized.where("record_type = 'response'")
        .join(
            revisits.select("payload_digest").distinct(), "payload_digest", "left_semi"
        )
        .groupBy("payload_digest")
        .agg(F.first("payload").alias("payload"))
    )
    resolved = lookup(
        revisits, originals, ["payload_digest"], "left", fits_broadcast=False
    )
    return materialized.where(~is_revisit).unionByName(resolved)


def _write_archives(
    batches: Iterator[pa.RecordBatch], folder: str, limit: int, date: str, level: int
) -> Iterator[pa.RecordBatch]:
    members = (
        _build_page_record(**page, date=date, level=level)
        for batch in batches
        for start in range(0, len(batch), _MAX_BATCH_ROWS)
        for page in batch.slice(start, _MAX_BATCH_ROWS).to_pylist()
    )
    filesystem, base_dir = _resolve_filesystem(folder)
    for first_member in members:
        filesystem.create_dir(base_dir)
        name = f"{uuid.uuid4().hex}.warc.gz"
        tmp_path, count = f"{base_dir}/.{name}.draft", 0
        with filesystem.open_output_stream(
            tmp_path, compression=None, buffer_size=2**20
        ) as stream:
            for member in chain([first_member], members):
                stream.write(member)
                count += 1
                if stream.tell() >= limit:
                    break
        filesystem.move(tmp_path, f"{base_dir}/{name}")
        yield pa.record_batch({"name": [name], "n_records": [count]})


def _build_page_record(
    page_id: int | None,
    url: str | None,
    payload: bytes,
    refers_to: int | None,
    date: str,
    level: int,
) -> bytes:
    digest = format_digest(hashlib.sha1(payload).digest())
    headers = {
        "WARC-Type": "response",
        "WARC-Record-ID": _record_id(page_id, digest),
        "WARC-Date": date,
        "WARC-Target-URI": _UNSAFE_IN_URI.sub(
            lambda match: quote(match[0]), url or "about:blank"
        ),
        "WARC-Payload-Digest": digest,
        "Content-Type": "application/http; msgtype=response",
        "Page-ID": page_id,
    }
    http_head = (
        "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
        f"Content-Length: {len(payload)}\r\n\r\n"
    ).encode()
    if refers_to is None:
        return compress_record(headers, http_head + payload, level)
    revisit_headers = {
        "WARC-Type": "revisit",
        "WARC-Profile": _REVISIT_PROFILE,
        "WARC-Refers-To": _record_id(refers_to, digest),
        "Refers-To-Page-ID": refers_to,
    }
    return compress_record(headers | revisit_headers, http_head, level)


def _record_id(page_id: int | None, digest: str) -> str:
    """Build a deterministic id so a revisit can reference a response written by another task."""
    return f"<{uuid.uuid5(uuid.NAMESPACE_OID, f'{page_id}/{digest}').urn}>"


def _read_archives(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rows, buffered_bytes = [], 0
    for archive in chain.from_iterable(batch.to_pylist() for batch in batches):
        for record in _read_archive_records(**archive):
            rows.append(_record_to_row(record, archive["path"]))
            buffered_bytes += len(record.payload) + 1024
            if buffered_bytes >= _BATCH_BYTES:
                yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)
                rows, buffered_bytes = [], 0
    yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)


def _read_archive_records(path: str, n_records: int | None) -> Iterator[Record]:
    filesystem, file_path = _resolve_filesystem(path)
    count = 0
    with filesystem.open_input_stream(
        file_path, compression=None, buffer_size=2**20
    ) as stream:
        try:
            for record in read_records(stream):
                count += 1
                yield record
        except CorruptArchiveError as error:
            raise CorruptArchiveError(f"{path}: {error}") from error
    if n_records not in (None, count):
        raise CorruptArchiveError(
            f"{path}: {count} records, but {n_records} were written"
        )


def _record_to_row(record: Record, archive_path: str) -> dict:
    headers = record.headers
    payload = record.payload
    size = len(record.payload)
    if headers.get("warc-type") == "revisit":
        payload = None
        size = _parse_int(record.http_headers.get("content-length"))
    if "warc-payload-digest" in headers:
        digest = parse_digest(headers["warc-payload-digest"])[1].hex()
    else:
        digest = None if payload is None else hashlib.sha1(payload).hexdigest()
    return {
        "page_id": _parse_int(headers.get("page-id")),
        "url": headers.get("warc-target-uri"),
        "record_type": headers.get("warc-type"),
        "refers_to": _parse_int(headers.get("refers-to-page-id")),
        "payload": payload,
        "payload_bytes": size,
        "payload_digest": digest,
        "archive": archive_path,
        "offset": record.offset,
    }


def _parse_int(text: str | None) -> int | None:
    return int(text) if text and text.removeprefix("-").isdecimal() else None


def _resolve_filesystem(path: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Spark path, which is not percent-encoded, to an Arrow filesystem and path."""
    return fs.FileSystem.from_uri(quote(re.sub(r"^s3[an]:", "s3:", path), safe=":/@"))
