"""Plain Parquet tables and their run state, committed together through a transaction log.

Each table is a folder that any Parquet reader can open. A job stages its files in hidden subfolders, then commits
by appending a numbered log entry with the run state and the file moves to apply. A failure before the commit
changes nothing. After a failure following the commit, pending moves are completed the next time the store is used.
Replaced files are archived in ``_retired``, never deleted. A store supports only one writer at a time.
"""

import json
import posixpath
import re
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager, suppress
from dataclasses import asdict, dataclass, field
from datetime import date
from typing import Any
from urllib.parse import quote, unquote

from pyarrow.fs import FileInfo
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import concat, lit
from pyspark.sql.types import StructType

from litsieve.sources import files

# Corpus tables: the current rows, the rows added by the last update, and the quarantined input.
MAIN = "main"
CHANGES = "changes"
QUARANTINE = "quarantine"


class MissingTableError(LookupError):
    """Raised when a required table does not exist."""


@dataclass(frozen=True)
class Snapshot:
    """A transaction log entry. Version 0 represents a store with no commits.

    ``folders`` maps each table to its read paths: its own location in ``homes``, unless it is a linked table.
    """

    number: int = 0
    job: str = ""
    folders: dict[str, list[str]] = field(default_factory=dict)
    homes: dict[str, str] = field(default_factory=dict)
    schemas: dict[str, str] = field(default_factory=dict)
    state: dict[str, Any] = field(default_factory=dict)
    moves: list[tuple[str, str]] = field(default_factory=list)

    @property
    def run_date(self) -> date | None:
        """The date up to which source changes have been ingested (the high-water mark)."""
        iso_date = self.state.get("run_date")
        return date.fromisoformat(iso_date) if iso_date else None


class Store:
    """A main table at ``path``, plus its transaction log and auxiliary tables.

    The log and auxiliary tables are stored in hidden subfolders of ``state_path``, which defaults to ``path``.
    An existing Parquet table at ``path`` is treated as the main table, regardless of what wrote it.
    """

    def __init__(self, spark: SparkSession, path: str, state_path: str | None = None):
        self.spark = spark
        self.path = files.qualify_path(spark, path)
        self.state_path = files.qualify_path(spark, state_path or path)

    def latest(self) -> Snapshot:
        """Return the current snapshot, completing any pending file moves."""
        versions = self._numbers()
        snapshot = self.snapshot(versions[-1]) if versions else Snapshot()
        _apply_pending_moves(snapshot.moves)
        if snapshot.folders.get(MAIN) != [self.path] and list_table_parts(self.path):
            snapshot.folders[MAIN], snapshot.homes[MAIN] = [self.path], self.path
            snapshot.schemas.pop(MAIN, None)
        return snapshot

    def snapshot(self, version: int) -> Snapshot:
        """Load a snapshot by version. Versions start at 1."""
        return Snapshot(**json.loads(files.read_bytes(self._entry_path(version))))

    def history(self) -> list[Snapshot]:
        """Return the snapshots of all committed runs, oldest first."""
        return [self.snapshot(version) for version in self._numbers()]

    def read(
        self,
        name: str = MAIN,
        schema: str | None = None,
        snapshot: Snapshot | None = None,
    ) -> DataFrame:
        """Read a table as of the given or latest snapshot, defaulting to the schema it was written with."""
        latest = self.latest()
        snapshot = snapshot or latest
        paths = _get_table_folders(snapshot, name, self)
        if snapshot.number < latest.number:
            later_commits = (
                self.snapshot(version)
                for version in range(snapshot.number + 1, latest.number + 1)
            )
            paths = _resolve_moved_files(
                paths, [move for commit in later_commits for move in commit.moves]
            )
        return read_parts(self.spark, paths, schema or snapshot.schemas.get(name))

    def unused_folders(self, keep: int = 1) -> list[str]:
        """List archive folders that can be deleted without affecting the last ``keep`` snapshots."""
        history = self.history()
        moves = (
            move
            for snapshot in history[: max(len(history) - keep + 1, 0)]
            for move in snapshot.moves
        )
        folders = {posixpath.dirname(target) for _, target in moves}
        return sorted(
            folder
            for folder in folders
            if re.search(r"/_retired/\d+\Z", folder) and files.exists(folder)
        )

    def adopt(
        self, parquet_path: str, schema: str, name: str = MAIN, **state: Any
    ) -> "Store":
        """Register an existing Parquet table as copy-on-write: the first job to modify it writes a copy."""
        with self.draft("adopt") as draft:
            draft.link(
                name, [files.require_existing_path(self.spark, parquet_path)], schema
            )
            draft.remember(**state)
        return self

    def publish(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite a single table, commit, and read it back."""
        with self.draft(name) as draft:
            draft.replace(name, df)
        return self.read(name)

    @contextmanager
    def draft(self, job: str) -> Iterator["Draft"]:
        """Stage a job's writes and commit them together if the block exits without an error."""
        if self.path in list_table_parts(self.path):
            raise NotADirectoryError(
                f"{self.path} is a single file; adopt it into a folder to change it"
            )
        draft = Draft(self, job)
        entry_path = self._entry_path(draft.snapshot.number)
        try:
            yield draft
            if files.exists(entry_path):
                raise RuntimeError(
                    f"Another job published to {self.path} in the meantime; run this one again"
                )
        except BaseException:
            draft.remove_staging()
            raise
        entry = asdict(draft.snapshot) | {"moves": draft.moves()}
        files.make_folder(posixpath.dirname(entry_path))
        files.write_file_atomically(
            entry_path, [json.dumps(entry, indent=1, default=date.isoformat).encode()]
        )
        _apply_pending_moves(entry["moves"])
        draft.remove_staging()

    def _numbers(self) -> list[int]:
        entries = files.list_folder(f"{self.state_path}/_log")
        return [
            int(entry.base_name.removesuffix(".json"))
            for entry in entries
            if entry.extension == "json"
        ]

    def _entry_path(self, version: int) -> str:
        return f"{self.state_path}/_log/{version:08d}.json"


class Draft:
    """An open transaction that builds the next snapshot. Unmodified tables and state carry over."""

    def __init__(self, store: Store, job: str):
        self.store = store
        base = store.latest()
        self.snapshot = Snapshot(
            base.number + 1, job, base.folders, base.homes, base.schemas, base.state
        )
        self._staging: list[files.ManagedFolder] = []
        self._incoming: dict[str, str] = {}
        self._retiring: set[str] = set()

    def has(self, name: str) -> bool:
        """Return whether the table exists."""
        return name in self.snapshot.folders

    def home(self, name: str) -> str:
        """Return the location that the table is published to."""
        default_location = f"{self.store.state_path}/_tables/{quote(name, safe='')}"
        return (
            self.store.path
            if name == MAIN
            else self.snapshot.homes.get(name, default_location)
        )

    def parts(self, name: str) -> list[str]:
        """List a table's files, reflecting this draft's uncommitted changes."""
        folders = _get_table_folders(self.snapshot, name, self.store)
        retained = [
            path
            for folder in folders
            for path in list_table_parts(folder)
            if path not in self._retiring
        ]
        return retained + [
            staged
            for staged, target in self._incoming.items()
            if posixpath.dirname(target) in folders
        ]

    def read(self, name: str = MAIN, schema: str | None = None) -> DataFrame:
        """Read a table with this draft's uncommitted changes. The DataFrame is invalid after the commit."""
        folders = _get_table_folders(self.snapshot, name, self.store)
        parts = self.parts(name)
        is_unchanged = parts == [
            path for folder in folders for path in list_table_parts(folder)
        ]
        schema = schema or self.snapshot.schemas.get(name)
        return read_parts(self.store.spark, folders if is_unchanged else parts, schema)

    def replace(self, name: str, df: DataFrame, at: str | None = None) -> None:
        """Overwrite a table at its :meth:`home`. If given, ``at`` becomes the table's new location."""
        if at:
            self.snapshot.homes[name] = files.qualify_path(self.store.spark, at)
        self.exchange(
            name, self.write(name, df), list_table_parts(self.home(name)), df.schema
        )

    def append(self, name: str, df: DataFrame) -> None:
        """Append rows to a table managed by the store (not a linked one), without rewriting existing files."""
        self.exchange(name, self.write(name, df), [], df.schema)

    def replace_several(
        self, names: Iterable[str], df: DataFrame, table_name_col: Column
    ) -> None:
        """Overwrite several tables in a single pass, routing each row by ``table_name_col``."""
        folder = self._new_staging(self.store.path)
        df.withColumn("table", table_name_col).write.partitionBy("table").parquet(
            folder
        )
        partitions = {
            unquote(entry.base_name): f"{folder}/{entry.base_name}"
            for entry in files.list_folder(folder)
        }
        for name in names:
            partition_path = partitions.get(f"table={name}")
            parts = (
                list_table_parts(partition_path)
                if partition_path
                else self.write(name, df.limit(0))
            )
            self.exchange(name, parts, list_table_parts(self.home(name)), df.schema)

    def replace_each(
        self,
        base_name: str,
        df: DataFrame,
        partition_col: str,
        values: Iterable[str | int],
    ) -> None:
        """Overwrite ``<base_name>-<value>`` for each given value, and link all such tables as ``base_name``."""
        prefix = f"{base_name}-"
        self.replace_several(
            [f"{prefix}{value}" for value in values],
            df,
            concat(lit(prefix), partition_col),
        )
        partition_paths = [
            folders[0]
            for name, folders in self.snapshot.folders.items()
            if name.startswith(prefix)
        ]
        self.link(base_name, partition_paths, schema_to_ddl(df.schema))

    def clear(self, name: str) -> None:
        """Truncate a table if it exists."""
        if self.has(name):
            self.replace(name, self.read(name).limit(0))

    def write(self, name: str, df: DataFrame) -> dict[str, FileInfo]:
        """Write files for a table to a staging folder hidden from its readers."""
        if name != MAIN and self.home(name) == self.store.path:
            raise ValueError(f"Table {name!r} needs another path than the main table")
        folder = self._new_staging(self.home(name))
        df.write.parquet(folder)
        return list_table_parts(folder)

    def exchange(
        self,
        name: str,
        new: Iterable[str],
        old: Iterable[str],
        schema: StructType,
        prefixes: Mapping | None = None,
    ) -> None:
        """Replace a table's ``old`` files with ``new`` staged files, prefixing any file names found in ``prefixes``."""
        location = self.snapshot.homes[name] = self.home(name)
        for path in new:
            file_name = posixpath.basename(path)
            self._incoming[path] = (
                f"{location}/{(prefixes or {}).get(file_name, '')}{file_name}"
            )
        self._retiring.update(old)
        self.snapshot.folders[name], self.snapshot.schemas[name] = [
            location
        ], schema_to_ddl(schema)

    def link(self, name: str, folders: list[str], schema: str) -> None:
        """Point a table at external Parquet folders."""
        if self.home(name) not in folders:
            self._retiring.update(list_table_parts(self.home(name)))
        self.snapshot.folders[name], self.snapshot.schemas[name] = folders, schema

    def remember(self, **state: Any) -> None:
        """Update the run state, which is committed together with the tables."""
        self.snapshot.state.update(state)

    def moves(self) -> list[tuple[str, str]]:
        """List the file moves to apply on commit. New files move first so that no row is ever missing."""
        archive_dir = f"_retired/{self.snapshot.number:08d}"
        archive_moves = (
            (path, f"/{archive_dir}/".join(posixpath.split(path)))
            for path in sorted(self._retiring)
        )
        return [*self._incoming.items(), *archive_moves]

    def remove_staging(self) -> None:
        """Delete this draft's staging folders."""
        for folder in self._staging:
            folder.remove()

    def _new_staging(self, parent: str) -> str:
        self._staging.append(files.ManagedFolder(parent, "_incoming"))
        return f"{self._staging[-1].path}/rows"


def list_table_parts(path: str) -> dict[str, FileInfo]:
    """Return a table's Parquet files and partition folders, keyed by path. Other entries are ignored."""
    parts = {}
    for entry in files.list_folder(path):
        if entry.is_file and entry.path.endswith(files.strip_scheme(path)):
            return {path: entry}
        if re.fullmatch(
            r"(?![_.])(part-.*|.*\.parquet)" if entry.is_file else r"(?![_.]).+=.*",
            entry.base_name,
        ):
            parts[f"{path}/{entry.base_name}"] = entry
    return parts


def read_parts(
    spark: SparkSession, paths: Iterable[str], schema: StructType | str | None
) -> DataFrame:
    """Read Parquet files or folders, preserving the partition columns encoded in folder names."""
    paths, reader = list(paths), spark.read.schema(schema) if schema else spark.read
    if len({posixpath.dirname(path) for path in paths}) == 1 and all(
        "=" in posixpath.basename(path) for path in paths
    ):
        reader = reader.option("basePath", posixpath.dirname(paths[0]))
    return reader.parquet(*paths)


def schema_to_ddl(schema: StructType) -> str:
    """Convert a schema to a DDL string of column names and types."""
    return ", ".join(
        f"`{column.name}` {column.dataType.simpleString()}" for column in schema
    )


def _get_table_folders(snapshot: Snapshot, name: str, store: Store) -> list[str]:
    if name not in snapshot.folders:
        raise MissingTableError(f"{store.path} has no table {name!r}")
    return snapshot.folders[name]


def _apply_pending_moves(moves: Sequence[tuple[str, str]]) -> None:
    """Apply any pending file moves. Moves run in order, so checking the last one shows whether any remain."""
    if moves and files.exists(moves[-1][0]) and not files.exists(moves[-1][1]):
        for folder in {posixpath.dirname(target) for _, target in moves}:
            files.make_folder(folder)
        for source, target in moves:
            with suppress(FileNotFoundError):
                files.move(source, target)
            if not files.exists(target):
                raise FileNotFoundError(
                    f"{source} was to be moved to {target}, but is gone"
                )


def _resolve_moved_files(folders: list[str], moves: list[tuple[str, str]]) -> list[str]:
    """Return the current paths of the files that were in ``folders`` before ``moves`` were applied."""
    current_paths = {
        path: path for folder in folders for path in list_table_parts(folder)
    }
    for source, target in reversed(moves):
        current_paths.pop(target, None)
        if posixpath.dirname(source) in folders:
            current_paths[source] = target
    return list(current_paths.values())
