"""Reading and writing indexed WARC 1.1 archives of web pages.

Each record is a separate gzip member, and a Parquet index stores its file, offset, length, URL and digest. Readers
filter the index and fetch only the matching byte ranges, in offset order, coalescing nearby ranges into one read.
"""

import gzip
import string
import uuid
from collections.abc import Iterator, Sequence
from datetime import datetime, timezone
from itertools import groupby
from urllib.parse import quote

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lit, pmod, sha2, xxhash64
from pyspark.sql.pandas.types import from_arrow_type
from pyspark.sql.types import StructField, StructType
from xxhash import xxh3_64_hexdigest

from litsieve.llm.arrays import lengths_to_offsets
from litsieve.llm.staging import broadcast_if_small, workspace
from litsieve.operators.scaling import prepare_lookup_join
from litsieve.session import temporary_settings
from litsieve.sources.files import (
    exists,
    make_folder,
    open_file,
    qualify_path,
    write_file_atomically,
)
from litsieve.sources.scratch import stage

# Gaps up to MAX_GAP_BYTES are cheaper to read than to skip. Coalesced ranges stop growing at MAX_READ_BYTES.
MAX_GAP_BYTES = 64 * 1024
MAX_READ_BYTES = 4 * 1024 * 1024

# Archives are divided into splits of this size. One task reads all the selected records in a split.
_SPLIT_BYTES = 4 * 1024 * 1024

_HTTP_HEADER = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_INDEX_SCHEMA = (
    "page_id bigint, url string, payload_digest string, refers_to bigint, "
    "record_type string, record_id string, file string, offset bigint, length bigint"
)
_RECORD_TYPE = pa.struct(
    [
        ("page_id", pa.int64()),
        ("record_type", pa.string()),
        ("refers_to", pa.int64()),
        ("response_id", pa.string()),
        ("payload", pa.binary()),
    ]
)


def write_archives(
    pages: DataFrame,
    folder: str,
    fetched_at: datetime | None = None,
    min_revisit_bytes: int = 100,
    archive_bytes: int = 32 * 1024 * 1024,
) -> DataFrame:
    """Write one record per row of ``page_id``, ``url`` and ``html`` to a new folder, and return the index.

    The payload is the UTF-8 encoded HTML, or empty for null. Payloads of at least ``min_revisit_bytes`` are
    deduplicated: the row with the smallest id becomes a response and the others become revisits, which omit the
    payload. Rows that repeat that id or have a null id are also responses. Each archive holds about ``archive_bytes``
    of uncompressed payload.

    The index is committed last and references only complete archives. A retried task writes the same files.
    """
    spark = pages.sparkSession
    folder = qualify_path(spark, folder)
    if exists(f"{folder}/index"):
        raise FileExistsError(f"{folder} already has an index")
    make_folder(f"{folder}/archives")
    date = (
        (fetched_at or datetime.now())
        .astimezone(timezone.utc)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch_index, batch in enumerate(batches):
            yield _write_archive(
                batch,
                folder,
                f"{TaskContext.get().partitionId():05}-{batch_index:05}",
                date,
            )

    payload = coalesce("html", lit("")).cast("binary")
    records = pages.select(
        col("page_id").cast("bigint"), "url", payload.alias("payload")
    )
    records = records.withColumn("payload_digest", sha2("payload", 256))
    limits = {"maxBytesPerBatch": archive_bytes, "maxRecordsPerBatch": 100_000}
    with workspace(spark), temporary_settings(
        spark, {f"spark.sql.execution.arrow.{k}": limits[k] for k in limits}
    ):
        _with_revisits(records, min_revisit_bytes).mapInArrow(
            write, _INDEX_SCHEMA
        ).write.parquet(f"{folder}/index")
    return read_index(spark, folder)


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    """Read the Parquet index of an archive folder."""
    return spark.read.schema(_INDEX_SCHEMA).parquet(f"{folder}/index")


def read_records(index_rows: DataFrame, folder: str) -> DataFrame:
    """Read the records for the given index rows: ``page_id``, ``url``, ``record_type``, ``refers_to``, ``payload``.

    All columns except ``url`` come from the archives. A revisit resolves to the payload of the response it references,
    even if that response is not in ``index_rows``.
    """
    folder = qualify_path(index_rows.sparkSession, folder)
    locations = index_rows.select("url", "record_type", "file", "offset", "length")
    fields = ["record.page_id", "url", "record.record_type", "record.refers_to"]
    responses = _fetch_records(
        locations.where("record_type = 'response'"), folder
    ).select(*fields, "record.payload")

    revisits = _fetch_records(
        locations.where("record_type = 'revisit'"), folder
    ).select(*fields, "record.response_id")
    index = (
        read_index(index_rows.sparkSession, folder)
        .where("record_type = 'response'")
        .dropDuplicates(["record_id"])
    )
    index = prepare_lookup_join(
        index.selectExpr("record_id AS response_id", "file", "offset", "length")
    )
    # Many revisits may reference the same response, so salt the partition key to avoid skew.
    resolved = _fetch_records(
        revisits.join(index, "response_id"), folder, pmod("page_id", lit(256))
    )
    return responses.union(
        resolved.select("page_id", "url", "record_type", "refers_to", "record.payload")
    )


def coalesce_ranges(
    offsets: Sequence[int], lengths: Sequence[int]
) -> Iterator[tuple[int, int, range]]:
    """Coalesce sorted byte ranges into reads, yielding the start, end and covered range indices of each."""
    first = end = 0
    for i, (offset, length) in enumerate(zip(offsets, lengths)):
        is_too_long = offset + length > max(end, offsets[first] + MAX_READ_BYTES)
        if i and (offset > end + MAX_GAP_BYTES or is_too_long):
            yield offsets[first], end, range(first, i)
            first = i
        end = max(end, offset + length)
    if offsets:
        yield offsets[first], end, range(first, len(offsets))


def _with_revisits(records: DataFrame, min_bytes: int) -> DataFrame:
    """Add ``refers_to``. Only ids and digests are aggregated; the result is joined back to payloads by unique id."""
    digests = stage(
        records.where(F.length("payload") >= min_bytes).select(
            "page_id", "payload_digest"
        )
    )
    responses = digests.groupBy("payload_digest").agg(
        F.min("page_id").alias("refers_to")
    )
    revisits = digests.join(prepare_lookup_join(responses), "payload_digest").where(
        "page_id > refers_to"
    )
    version = xxhash64("payload_digest").alias("version")
    revisits = broadcast_if_small(
        revisits.select("page_id", version, "refers_to").distinct()
    )
    return records.withColumn("version", version).join(
        revisits, ["page_id", "version"], "left"
    )


def _write_archive(
    batch: pa.RecordBatch, folder: str, archive_id: str, date: str
) -> pa.RecordBatch:
    members, record_types, record_ids = [], [], []
    for row_index, row in enumerate(batch.to_struct_array()):
        fields, block = _build_record(row.as_py(), date, f"{archive_id}-{row_index}")
        header = "".join(
            f"{name}: {value}\r\n"
            for name, value in fields.items()
            if value is not None
        )
        members.append(
            gzip.compress(
                f"WARC/1.1\r\n{header}\r\n".encode() + block + b"\r\n\r\n", 1, mtime=0
            )
        )
        record_types.append(fields["WARC-Type"])
        record_ids.append(fields["WARC-Record-ID"])
    name = f"{archive_id}-{xxh3_64_hexdigest(b''.join(member[-8:] for member in members))}.warc.gz"
    write_file_atomically(f"{folder}/archives/{name}", members)

    lengths = [len(member) for member in members]
    index = {
        column: batch[column]
        for column in ("page_id", "url", "payload_digest", "refers_to")
    }
    index |= {
        "record_type": record_types,
        "record_id": record_ids,
        "file": [name] * len(members),
    }
    return pa.record_batch(
        index | {"offset": lengths_to_offsets(lengths)[:-1], "length": lengths}
    )


def _build_record(page: dict, date: str, fallback_id: str) -> tuple[dict, bytes]:
    """Return the WARC header fields and content block for a page."""
    is_revisit = page["refers_to"] is not None
    block = _HTTP_HEADER % len(page["payload"]) + (
        b"" if is_revisit else page["payload"]
    )
    fields = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": _record_id(
            fallback_id if page["page_id"] is None else page["page_id"],
            page["payload_digest"],
        ),
        "WARC-Date": date,
        "WARC-Target-URI": quote(page["url"] or "about:blank", safe=string.punctuation),
        "WARC-Payload-Digest": f"sha256:{page['payload_digest']}",
        "WARC-Profile": _REVISIT_PROFILE if is_revisit else None,
        "WARC-Refers-To": (
            _record_id(page["refers_to"], page["payload_digest"])
            if is_revisit
            else None
        ),
        "Page-ID": page["page_id"],
        "Refers-To-Page-ID": page["refers_to"],
        "Content-Type": "application/http;msgtype=response",
        "Content-Length": len(block),
    }
    return fields, block


def _record_id(page_id: int | str, digest: str) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_OID, f'{page_id} {digest}').urn}>"


def _fetch_records(locations: DataFrame, folder: str, *salt_cols) -> DataFrame:
    """Add the parsed ``record`` at each row's ``file``, ``offset`` and ``length``."""

    def fetch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            records, buffered_bytes = [], 0
            for n_read, record in enumerate(_read_sorted(batch, folder), 1):
                records.append(record)
                buffered_bytes += len(record["payload"])
                if buffered_bytes >= MAX_READ_BYTES or n_read == len(batch):
                    yield batch[n_read - len(records) : n_read].append_column(
                        "record", pa.array(records, _RECORD_TYPE)
                    )
                    records, buffered_bytes = [], 0

    n_partitions = int(locations.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    partitioned = locations.repartition(
        n_partitions, "file", expr(f"offset DIV {_SPLIT_BYTES}"), *salt_cols
    )
    schema = StructType(
        [*locations.schema, StructField("record", from_arrow_type(_RECORD_TYPE))]
    )
    return partitioned.sortWithinPartitions("file", "offset").mapInArrow(fetch, schema)


def _read_sorted(locations: pa.RecordBatch, folder: str) -> Iterator[dict]:
    rows = zip(*locations.select(["file", "offset", "length"]).to_pydict().values())
    for file_name, file_rows in groupby(rows, key=lambda row: row[0]):
        _, offsets, lengths = zip(*file_rows)
        with open_file(f"{folder}/archives/{file_name}") as archive:
            for start, end, range_indices in coalesce_ranges(offsets, lengths):
                data = archive.read_at(end - start, start)
                for i in range_indices:
                    relative_offset = offsets[i] - start
                    yield _parse_record(
                        gzip.decompress(
                            data[relative_offset : relative_offset + lengths[i]]
                        )
                    )


def _parse_record(record: bytes) -> dict:
    header, _, body = record.partition(b"\r\n\r\n")
    version, *lines = header.decode().split("\r\n")
    fields = dict(line.split(": ", 1) for line in lines)
    if (
        not version.startswith("WARC/")
        or body[int(fields["Content-Length"]) :] != b"\r\n\r\n"
    ):
        raise ValueError(
            "The index points at something that is not a whole WARC record"
        )
    page_id, refers_to = (
        int(fields[name]) if name in fields else None
        for name in ("Page-ID", "Refers-To-Page-ID")
    )
    return {
        "page_id": page_id,
        "record_type": fields["WARC-Type"],
        "refers_to": refers_to,
        "response_id": fields.get("WARC-Refers-To"),
        "payload": body[:-4].partition(b"\r\n\r\n")[2],
    }
