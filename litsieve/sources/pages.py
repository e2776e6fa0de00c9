"""I/O for XML pages stored in folders or table cells, represented as rows of ``file_name`` and ``file_text``.

All readers return a page as one or more rows, each a self-contained chunk (see :mod:`litsieve.sources.cutting`).
Rows from the same page have identical values in all other columns.
"""

import hashlib
import math
import posixpath
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileInfo
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col, concat, lit, substring_index

from litsieve.sources.cutting import split_page
from litsieve.sources.files import (
    require_existing_path,
    list_folder,
    make_folder,
    qualify_path,
    read_bytes,
    strip_scheme,
    write_file_atomically,
)

_TASK_BYTES = 128 * 1024 * 1024
_BATCH_BYTES = 2 * 1024 * 1024

# Estimated cost of opening a file, expressed as the equivalent number of bytes read.
_FILE_OPEN_COST_BYTES = 4096

_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)


@dataclass(frozen=True)
class PageFolder:
    """A point-in-time listing of the ``*.xml`` files directly in a folder."""

    spark: SparkSession
    path: str
    entries: list[FileInfo]

    @classmethod
    def at(cls, spark: SparkSession, path: str) -> "PageFolder":
        """List the XML files at ``path``, which may be a folder or a single file."""
        path = require_existing_path(spark, path)
        entries = [
            entry
            for entry in list_folder(path)
            if entry.is_file and entry.base_name.endswith(".xml")
        ]
        is_file = len(entries) == 1 and entries[0].path.endswith(strip_scheme(path))
        return cls(spark, posixpath.dirname(path) if is_file else path, entries)

    def fingerprint(self) -> str:
        """Return a hash of the batch's folder path and its file names, sizes and modification times."""
        listing = [
            (entry.base_name, entry.size, entry.mtime_ns) for entry in self.entries
        ]
        return hashlib.sha256(repr((self.path, listing)).encode()).hexdigest()

    def read(self, parallelism: int | None = None) -> DataFrame:
        """Read the pages using at least ``parallelism`` tasks, balanced by file size.

        Chunks are shuffled only if a single page exceeds twice the average bytes per task.
        """
        sizes = np.array(
            [entry.size + _FILE_OPEN_COST_BYTES for entry in self.entries], float
        )
        num_tasks = max(
            parallelism or self.spark.sparkContext.defaultParallelism,
            math.ceil(sizes.sum() / _TASK_BYTES),
        )
        bytes_per_task = sizes.sum() / num_tasks
        task_assignments = {
            "file_name": pa.array(
                [entry.base_name for entry in self.entries], pa.string()
            ),
            "task": ((np.cumsum(sizes) - sizes / 2) / bytes_per_task).astype(np.int32),
        }
        partitioned_df = (
            self.spark.createDataFrame(pa.table(task_assignments))
            .coalesce(1)
            .repartitionById(num_tasks, "task")
        )
        chunks = read_named_pages(partitioned_df.drop("task"), self.path)
        return (
            chunks.repartition(num_tasks)
            if sizes.max(initial=0) > 2 * bytes_per_task
            else chunks
        )


def is_page_name(file_name: Column) -> Column:
    """Return whether a file belongs to a batch, meaning it is directly in the folder and ends in ``.xml``."""
    return file_name.endswith(".xml") & ~file_name.contains("/")


def read_pages(
    spark: SparkSession, path: str, parallelism: int | None = None
) -> DataFrame:
    """Read the ``*.xml`` files in a folder non-recursively, or the single file at ``path``."""
    return PageFolder.at(spark, path).read(parallelism)


def read_named_pages(file_names_df: DataFrame, folder: str) -> DataFrame:
    """Read each file listed in ``file_name``. Every file produces at least one row or fails the job.

    Tasks open the files directly because Spark's file sources silently skip empty and hidden files.
    """

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from _iter_chunk_batches(
                batch,
                (
                    read_bytes(f"{folder}/{name}")
                    for name in batch["file_name"].to_pylist()
                ),
            )

    return _map_to_chunks(file_names_df, read_partition)


def split_page_rows(files_df: DataFrame) -> DataFrame:
    """Split the page in each ``file_text`` into chunks. The other columns must uniquely identify each input row."""

    def split_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pages = (
                text.as_py() or b"" for text in batch["file_text"].cast(pa.binary())
            )
            yield from _iter_chunk_batches(batch.drop_columns("file_text"), pages)

    return _map_to_chunks(files_df, split_partition)


def stream_page_names(
    spark: SparkSession, folder: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream the ``file_name`` of each page that lands in a folder, except those in :func:`list_skipped_page_names`."""
    # By default Spark skips files a week older than the newest, and a late page may keep its old modification time.
    # Without recursive lookup, Spark would treat subfolders like "a=b" as partitions and skip the top-level files.
    reader = spark.readStream.options(
        maxFileAge="36500d", pathGlobFilter="*.xml", recursiveFileLookup=True
    )
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    file_stream = reader.format("binaryFile").schema(_BINARY_FILE_SCHEMA).load(folder)
    files_df = file_stream.withColumn("file_name", substring_index("path", "/", -1))
    is_top_level = col("path").endswith(
        concat(lit(f"{strip_scheme(folder)}/"), "file_name")
    )
    return files_df.filter(is_top_level).select("file_name")


def list_skipped_page_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the names of the empty and hidden page files that a Spark file stream skips."""
    entries = PageFolder.at(spark, folder).entries
    return [
        entry.base_name
        for entry in entries
        if entry.size == 0 or entry.base_name.startswith(("_", "."))
    ]


def write_pages(pages: DataFrame, folder: str, subfolder: Column | None = None) -> None:
    """Write files from the executors, concatenating consecutive rows with the same path within a partition.

    Each file is written atomically, and task retries are idempotent.
    """
    folder = qualify_path(pages.sparkSession, folder)
    make_folder(folder)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (
            row
            for batch in batches
            for row in zip(batch["path"].to_pylist(), batch["file_text"])
        )
        for (*parents, name), file_rows in groupby(rows, itemgetter(0)):
            if "/" in name:
                raise ValueError(f"{name!r} is not the name of a file in the folder")
            for parent in parents:
                make_folder(f"{folder}/{parent}")
            write_file_atomically(
                "/".join([folder, *parents, name]),
                (text.as_buffer() for _, text in file_rows if text.is_valid),
            )
        return iter(())

    path_segments = (
        array("file_name") if subfolder is None else array(subfolder, "file_name")
    )
    write_df = pages.select(path_segments.alias("path"), "file_text").mapInArrow(
        write_partition, "file_name string"
    )
    write_df.write.format("noop").mode("append").save()


def unpack_archive(archive: DataFrame, folder: str) -> None:
    """Extract archived pages to a batch folder as ``<file_id>.xml``, since their original names are not unique."""
    pages = archive.filter(is_page_name(col("file_name")))
    write_pages(pages.withColumn("file_name", concat("file_id", lit(".xml"))), folder)


def archived_file_id(file_name: Column | str) -> Column:
    """Extract the file ID from the name of a file written by :func:`unpack_archive`."""
    return substring_index(file_name, ".", 1).cast("bigint")


def _map_to_chunks(df: DataFrame, map_func) -> DataFrame:
    schema = (
        df.drop("file_text").withColumn("file_text", lit(None).cast("binary")).schema
    )
    return df.mapInArrow(map_func, schema).withColumn(
        "file_text", col("file_text").cast("string")
    )


def _iter_chunk_batches(
    metadata_batch: pa.RecordBatch, pages: Iterable[bytes]
) -> Iterator[pa.RecordBatch]:
    row_indices, chunks, buffered_bytes = [], [], 0
    for row_index, page in enumerate(pages):
        for chunk in split_page(page):
            if buffered_bytes >= _BATCH_BYTES:
                yield metadata_batch.take(row_indices).append_column(
                    "file_text", pa.array(chunks)
                )
                row_indices, chunks, buffered_bytes = [], [], 0
            row_indices.append(row_index)
            chunks.append(chunk)
            buffered_bytes += len(chunk)
    if chunks:
        yield metadata_batch.take(row_indices).append_column(
            "file_text", pa.array(chunks)
        )
