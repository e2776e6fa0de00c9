"""Intermediate tables in the shared folder that the cluster names in ``spark.checkpoint.dir``.

A staged table cuts lineage and outlives any executor. As Parquet it also gives later steps column
pruning and a true size, by which Spark chooses their joins.
"""

import atexit
import logging
import tempfile
import threading
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from litsieve.sources import files

_folders_to_remove_at_exit: list[files.ManagedFolder] = []
_staged_folders: ContextVar[list[files.ManagedFolder]] = ContextVar("staged")


def new_folder(spark: SparkSession, purpose: str) -> str:
    """Log and return a unique path under the staging root for persistent output."""
    path = files.ManagedFolder(_get_staging_root(spark), purpose).path
    logging.getLogger(__name__).info("Writing %s to %s", purpose, path)
    return path


@contextmanager
def temporary_folder(spark: SparkSession, purpose: str) -> Iterator[str]:
    """Yield a unique path under the staging root and delete the folder on exit."""
    folder = files.ManagedFolder(_get_staging_root(spark), purpose)
    try:
        yield folder.path
    finally:
        # Deleting many files is slow, so clean up in the background to avoid blocking the job.
        threading.Thread(target=folder.remove).start()


def stage(rows: DataFrame, **write_options) -> DataFrame:
    """Materialize rows as Parquet and read them back. The files last until the :func:`scope` or application exits."""
    return _stage_and_track(
        _staged_folders.get(_folders_to_remove_at_exit), rows, **write_options
    )


def stage_and_count(rows: DataFrame) -> tuple[DataFrame, int]:
    """:func:`stage` rows and return them with their count. Counting reads only the Parquet footers."""
    staged_df = stage(rows)
    return staged_df, staged_df.count()


@contextmanager
def scope() -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Delete the tables staged within a ``with`` block or decorated job when it exits.

    Yields a variant of :func:`stage` that stages into the parent scope, for results that must outlive the block.
    """
    stage_in_parent_scope = partial(
        _stage_and_track, _staged_folders.get(_folders_to_remove_at_exit)
    )
    folders: list[files.ManagedFolder] = []
    token = _staged_folders.set(folders)
    try:
        yield stage_in_parent_scope
    finally:
        _staged_folders.reset(token)
        _remove_folders(folders)


def _stage_and_track(
    folders: list[files.ManagedFolder], rows: DataFrame, **write_options
) -> DataFrame:
    spark = rows.sparkSession
    folder = files.ManagedFolder(_get_staging_root(spark), "staged")
    folders.append(folder)
    rows.write.options(**write_options).parquet(folder.path)
    return spark.read.schema(rows.schema).parquet(folder.path)


def _get_staging_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share"
            )
        _folders_to_remove_at_exit.append(
            files.ManagedFolder(tempfile.gettempdir(), "litsieve")
        )
        sc.setCheckpointDir(_folders_to_remove_at_exit[-1].path)
        checkpoint_dir = sc.getCheckpointDir()
    return files.qualify_path(spark, checkpoint_dir)


def _remove_folders(folders: list[files.ManagedFolder]) -> None:
    for folder in folders:
        folder.remove()


atexit.register(_remove_folders, _folders_to_remove_at_exit)
