"""Copy-on-write table updates by key, with a cost that scales with the batch rather than the table.

The rows of a write are range-partitioned into files by key, and each file name encodes its key range.
A batch reads only the files whose range includes one of its keys, and rewrites only those with a matching row.
"""

import math
import re
from collections import defaultdict
from collections.abc import Callable, Iterable
from urllib.parse import quote, unquote

import numpy as np
from pyarrow.fs import FileInfo
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, octet_length, shiftright, xxhash64, zeroifnull
from pyspark.sql.types import IntegralType, StructType

from litsieve.operators.merge import KeySet
from litsieve.session import temporary_settings
from litsieve.sources.store import Draft, schema_to_ddl, read_parts, list_table_parts

FILE_BYTES = 128 * 1024 * 1024

# Per-field overhead in a shuffled row, in addition to the field's text.
_FIELD_BYTES = 8

# Number of writes a table can accumulate before the smaller ones are compacted.
MAX_WRITES = 6

# Spark includes the same UUID in the name of every file from a single write.
_WRITE_ID_PATTERN = r"[0-9a-f]{8}(?:-[0-9a-f]{4}){3}-[0-9a-f]{12}|\Z"

# Batch keys are grouped into at most 2 ** _STEP_BITS buckets for comparison with the file key ranges.
_STEP_BITS = 20


class KeyedTable:
    """A keyed table in a draft, with its target schema. Modify it at most once per draft."""

    def __init__(self, draft: Draft, name: str, key: str, schema: StructType):
        self.draft = draft
        self.name = name
        self.key = key
        self.schema = schema
        self._spark = draft.store.spark
        is_integral_key = isinstance(schema[key].dataType, IntegralType)
        self._position = col(key).cast("bigint") if is_integral_key else xxhash64(key)
        self._label = f"by-{quote(key, safe='')}"
        self._files = list_table_parts(draft.home(name))

    def near(self, keys: DataFrame) -> DataFrame:
        """Read the files that may contain any of the keys. Return no rows if the table does not exist yet."""
        return (
            self._read(self._candidates(keys))
            if self._is_in_place()
            else self._read_whole()
        )

    def replace(self, df: DataFrame) -> None:
        """Overwrite the table with the given rows."""
        self._exchange(self._write_in_ranges(df), self._files)

    def append(self, df: DataFrame) -> None:
        """Append rows to the table."""
        self.revise(None, lambda existing_df: existing_df, df)

    def revise(
        self,
        keys: KeySet | None,
        row_filter: Callable[[DataFrame], DataFrame],
        insert_df: DataFrame,
    ) -> None:
        """Apply ``row_filter``, which may only drop rows matching ``keys``, then append ``insert_df``.

        Retained rows are shuffled only when small writes are compacted. The table is rewritten in full if it is
        stored in another location or its schema has changed other than by appending columns.
        """
        if not self._is_in_place():
            if not self.draft.has(self.name):
                return self.replace(insert_df)
            updated_df = row_filter(self._read_whole()).unionByName(insert_df)
            return self._exchange(self.draft.write(self.name, updated_df), self._files)

        compaction_paths = self._small_writes()
        rewrite_paths = (
            self._holding(keys, self._candidates(keys.rows) - compaction_paths)
            if keys
            else set()
        )
        if rewrite_paths:
            # Use one task per file so each new file stays within the key range of the file it replaces.
            task_per_file_conf = {
                f"spark.sql.files.{name}": 2 * FILE_BYTES
                for name in ("maxPartitionBytes", "openCostInBytes")
            }
            with temporary_settings(self._spark, task_per_file_conf):
                self._exchange(
                    self.draft.write(self.name, row_filter(self._read(rewrite_paths))),
                    rewrite_paths,
                )
        if compaction_paths:
            compacted_df = row_filter(self._read(compaction_paths)).coalesce(
                math.ceil(self._bytes(compaction_paths) / FILE_BYTES)
            )
            insert_df = compacted_df.unionByName(insert_df)
        self._exchange(self._write_in_ranges(insert_df), compaction_paths)

    def _is_in_place(self) -> bool:
        if self.draft.snapshot.folders.get(self.name) != [self.draft.home(self.name)]:
            return False
        if not self._files or not all(entry.is_file for entry in self._files.values()):
            return False
        stored_ddl = self.draft.snapshot.schemas.get(self.name) or schema_to_ddl(
            self.draft.read(self.name).schema
        )
        return f"{schema_to_ddl(self.schema)},".startswith(f"{stored_ddl},")

    def _read(self, paths: Iterable[str]) -> DataFrame:
        return read_parts(self._spark, sorted(paths), self.schema)

    def _read_whole(self) -> DataFrame:
        if not self.draft.has(self.name):
            return self._read([])
        return self.draft.read(self.name, schema_to_ddl(self.schema)).select(
            *self.schema.names
        )

    def _candidates(self, keys: DataFrame) -> set[str]:
        pattern = re.compile(rf"{re.escape(self._label)}_(-?\d+)_(-?\d+)_")
        matches = {
            path: pattern.match(entry.base_name) for path, entry in self._files.items()
        }
        key_ranges = {
            path: (int(match[1]), int(match[2]))
            for path, match in matches.items()
            if match
        }
        if not key_ranges:
            return set(self._files)
        low = min(bounds[0] for bounds in key_ranges.values())
        high = max(bounds[1] for bounds in key_ranges.values())
        shift = max((high - low).bit_length() - _STEP_BITS, 0)
        buckets = (
            keys.filter(self._position.between(low, high))
            .select(shiftright(self._position, shift))
            .distinct()
        )
        buckets = np.sort(buckets.toArrow()[0])
        pruned_paths = (
            path
            for path, (min_key, max_key) in key_ranges.items()
            if buckets.searchsorted(min_key >> shift)
            == buckets.searchsorted(max_key >> shift, "right")
        )
        return self._files.keys() - pruned_paths

    def _holding(self, keys: KeySet, paths: set[str]) -> set[str]:
        """Return the paths of files that contain any of the keys, reading only the key column."""
        if not paths:
            return paths
        matched_df = (
            keys.members(self._read(paths).select(self.key, "_metadata.file_name"))
            .select("file_name")
            .distinct()
        )
        file_names = {unquote(name) for name in matched_df.toArrow()[0].to_pylist()}
        return {path for path in paths if self._files[path].base_name in file_names}

    def _small_writes(self) -> set[str]:
        """Select files to compact: the smallest writes, then each next write no larger than the running total."""
        paths_by_write = defaultdict(list)
        for path, entry in self._files.items():
            paths_by_write[re.search(_WRITE_ID_PATTERN, entry.base_name)[0]].append(
                path
            )
        sorted_writes = sorted(
            (self._bytes(paths), paths) for paths in paths_by_write.values()
        )
        compaction_paths: set[str] = set()
        for index, (size, paths) in enumerate(
            sorted_writes if len(paths_by_write) >= MAX_WRITES else []
        ):
            if len(paths_by_write) - index < MAX_WRITES - 1 and size > max(
                self._bytes(compaction_paths), FILE_BYTES // 16
            ):
                break
            compaction_paths.update(paths)
        return compaction_paths

    def _bytes(self, paths: Iterable[str]) -> int:
        return sum(self._files[path].size for path in paths)

    def _write_in_ranges(self, df: DataFrame) -> dict[str, FileInfo]:
        """Write rows unsorted to measure their size and run any model only once, then range-partition if large."""
        staged_files = self.draft.write(self.name, df.select(*self.schema.names))
        total_bytes = sum(entry.size for entry in staged_files.values())
        if total_bytes <= FILE_BYTES:
            return staged_files
        # The second sort key acts as a salt so the rows of a hot key can span several files.
        range_columns = self._position, xxhash64(
            "_metadata.file_name", "_metadata.row_index"
        )
        num_partitions = math.ceil(
            max(total_bytes, self._unpacked_bytes(staged_files)) / FILE_BYTES
        )
        partitioned_df = self._read(staged_files).repartitionByRange(
            num_partitions, *range_columns
        )
        return self.draft.write(
            self.name, partitioned_df.sortWithinPartitions(self._position)
        )

    def _unpacked_bytes(self, paths: Iterable[str]) -> int:
        """Estimate the uncompressed size in a shuffle or sort. Repetitive text can be many times smaller in Parquet."""
        lengths = (
            octet_length(col(name).cast("string")).cast("bigint")
            for name in self.schema.names
        )
        totals = self._read(paths).agg(
            *(F.sum(zeroifnull(length) + _FIELD_BYTES) for length in lengths)
        )
        return sum(total or 0 for total in totals.first())

    def _exchange(
        self, new_files: dict[str, FileInfo], old_paths: Iterable[str]
    ) -> None:
        prefixes = {}
        # For a small write, computing key ranges costs more than file pruning would save.
        if sum(entry.size for entry in new_files.values()) > FILE_BYTES // 16:
            by_file = self._read(new_files).groupBy("_metadata.file_name")
            key_ranges = by_file.agg(F.min(self._position), F.max(self._position))
            prefixes = {
                name: f"{self._label}_{min_key or 0}_{max_key or 0}_"
                for name, min_key, max_key in key_ranges.collect()
            }
        self.draft.exchange(self.name, new_files, old_paths, self.schema, prefixes)
