"""Write web pages to WARC archives and read archives into a DataFrame.

Spark lists the files and distributes them across tasks. Tasks stream them through Arrow filesystems
(local mounts, HDFS, S3, GCS), so a file is never fully loaded into memory.
"""

import re
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from functools import partial
from itertools import chain
from urllib.parse import quote
from uuid import uuid4

from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.llm.tasks import map_rows, settle
from tallyhouse.llm.warc_records import (
    WarcError,
    encode_record,
    compute_warc_digest,
    read_records,
)
from tallyhouse.operators.lookup import lookup_join
from tallyhouse.sources.files import HadoopFileSystem

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

_HTTP_HEAD = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
_UNSAFE_IN_HEADER = re.compile(r"[\x00-\x20\x7f]")
_RECORD_SCHEMA = (
    "path string, offset long, headers map<string, string>, http_headers map<string, string>, "
    "payload binary, error string"
)


def write_archives(
    pages: DataFrame,
    folder: str,
    min_revisit_bytes: int = 0,
    captured_at: datetime | None = None,
) -> None:
    """Write a record per ``(page_id, url, html)`` row into ``folder``, one ``.warc.gz`` file per task.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the smallest ID is written
    as a response record, and the others as revisit records that refer to it. The output is complete
    once the ``manifest`` table in ``folder``, which lists the archives, has been committed. A retried
    task overwrites its own file, so retries never duplicate records.

    Null HTML becomes an empty payload and a null URL becomes ``about:blank``. Spaces and control
    characters in URLs are percent-encoded. A page with a null ID is never the target of a revisit.
    Duplicate rows produce duplicate records, extra columns are ignored, and empty input writes no archive.
    """
    payload = F.coalesce(F.col("html").cast("binary"), F.lit(b"")).alias("payload")
    df = pages.select(F.col("page_id").cast("long"), "url", payload)
    df = df.withColumn("digest", F.unhex(F.sha2("payload", 256)))
    aggregates = F.min("page_id").alias("original"), F.count("*").alias("copies")
    originals = (
        df.filter(F.length("payload") >= min_revisit_bytes)
        .groupBy("digest")
        .agg(*aggregates)
    )
    joined = lookup_join(df, settle(originals.filter("copies > 1")), ["digest"])

    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    output_uri = HadoopFileSystem(pages.sparkSession, folder).qualified(folder)
    write_partition = partial(_write_archive, output_uri, uuid4().hex, date)
    records = joined.select("page_id", "url", "payload", "original")
    map_rows(records, write_partition, "file string, records long").write.parquet(
        f"{output_uri}/manifest"
    )


def read_archives(spark: SparkSession, path: str, strict: bool = True) -> DataFrame:
    """Read the ``.warc.gz`` files under ``path`` into one row per record, verifying digests.

    The columns are ``path``, the ``offset`` of the record's gzip member, ``headers`` and ``http_headers``
    (maps keyed by lowercase name), ``payload`` and ``error``. Corrupt data fails the job unless
    ``strict`` is false, in which case it produces a row with an ``error`` and valid records are still read.
    Records may be any length. A folder without archives produces an empty DataFrame.
    """
    listing = spark.read.load(
        path, "binaryFile", pathGlobFilter="*.warc.gz", recursiveFileLookup=True
    )
    return map_rows(
        listing.select("path"), partial(_read_archives, strict), _RECORD_SCHEMA
    )


def parse_page_id(record_id: Column) -> Column:
    """Extract the page ID from a record ID generated by ``write_archives``, or null if it has none."""
    return F.regexp_extract(record_id, r"^<urn:tallyhouse:\w+:(-?\d+)>$", 1).try_cast(
        "long"
    )


def _resolve_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Hadoop-style URI to an Arrow filesystem and path."""
    if uri.startswith("file:"):
        return fs.LocalFileSystem(), re.sub("^file:/+", "/", uri)
    return fs.FileSystem.from_uri(quote(re.sub("^s3[an]:", "s3:", uri), safe=":/@"))


def _encode_page_record(crawl: str, date: str, page: tuple) -> bytes:
    page_id, url, payload, original_id = page
    is_revisit = original_id not in (None, page_id)
    headers = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": f"<urn:tallyhouse:{crawl}:{uuid4() if page_id is None else page_id}>",
        "WARC-Date": date,
        "WARC-Target-URI": _UNSAFE_IN_HEADER.sub(
            lambda match: quote(match[0]), url or "about:blank"
        ),
        "WARC-Payload-Digest": compute_warc_digest(payload),
        "Content-Type": "application/http; msgtype=response",
    }
    if is_revisit:
        headers |= {
            "WARC-Profile": REVISIT_PROFILE,
            "WARC-Refers-To": f"<urn:tallyhouse:{crawl}:{original_id}>",
        }
    return encode_record(
        headers, _HTTP_HEAD % len(payload) + (b"" if is_revisit else payload)
    )


def _write_archive(
    folder: str, crawl: str, date: str, pages: Iterator[tuple]
) -> Iterator[tuple]:
    if (first_page := next(pages, None)) is None:
        return
    task = TaskContext.get()
    filesystem, root = _resolve_filesystem(folder)
    filename = f"{crawl}-{task.partitionId():06d}.warc.gz"
    temp_path = f"{root}/_{crawl}-{task.taskAttemptId()}"
    record_count = 0
    with filesystem.open_output_stream(
        temp_path, compression=None, buffer_size=1 << 20
    ) as stream:
        for page in chain([first_page], pages):
            stream.write(_encode_page_record(crawl, date, page))
            record_count += 1
    filesystem.move(temp_path, f"{root}/{filename}")
    yield filename, record_count


def _read_archives(strict: bool, listing: Iterable[tuple]) -> Iterator[tuple]:
    for (uri,) in listing:
        filesystem, path = _resolve_filesystem(uri)
        with filesystem.open_input_file(path) as stream:
            for record in read_records(stream):
                if strict and record.error:
                    raise WarcError(f"{uri}, offset {record.offset}: {record.error}")
                yield uri, record.offset, record.headers, record.http_headers, record.payload, record.error
