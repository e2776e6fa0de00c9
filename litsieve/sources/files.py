"""Helpers to list, read and write individual files on shared storage from the driver or executors."""

import os
import posixpath
import re
import uuid
from collections.abc import Iterable
from urllib.parse import urlsplit

from pyarrow import NativeFile, fs
from pyspark.sql import SparkSession

_default_file_systems: dict[str, str] = {}


def qualify_path(spark: SparkSession, path: str | os.PathLike) -> str:
    """Qualify a path so that Spark and this module resolve it to the same location."""
    path = os.fspath(path).rstrip("/")
    if urlsplit(path).scheme:
        return path
    default_fs = _default_file_system(spark)
    if default_fs.startswith("file:"):
        return os.path.abspath(path)
    if not path.startswith("/"):
        raise ValueError(
            f"{path!r} is relative; give an absolute path or a URI on {default_fs}"
        )
    return default_fs.rstrip("/") + path


def require_existing_path(spark: SparkSession, path: str | os.PathLike) -> str:
    """Qualify an input path with :func:`qualify_path`, raising ``FileNotFoundError`` if it does not exist."""
    path = qualify_path(spark, path)
    if not exists(path):
        raise FileNotFoundError(f"{path} does not exist")
    return path


def strip_scheme(path: str) -> str:
    """Remove the scheme and host from a qualified path."""
    return posixpath.normpath(re.sub(r"^[\w+.-]+:(//[^/]*)?", "", path))


def list_folder(path: str) -> list[fs.FileInfo]:
    """List a folder's direct children, sorted by name. Return one entry for a file and none for a missing path."""
    file_system, fs_path = _resolve_file_system(path)
    info = file_system.get_file_info(fs_path)
    if info.is_file:
        return [info]
    entries = file_system.get_file_info(fs.FileSelector(fs_path, allow_not_found=True))
    return sorted(entries, key=lambda entry: entry.base_name)


def exists(path: str) -> bool:
    """Return whether a file or folder exists."""
    file_system, fs_path = _resolve_file_system(path)
    return file_system.get_file_info(fs_path).type != fs.FileType.NotFound


def make_folder(path: str) -> None:
    """Create a folder and its parents if they do not exist."""
    file_system, fs_path = _resolve_file_system(path)
    file_system.create_dir(fs_path)


def read_bytes(path: str) -> bytes:
    """Read an entire file as bytes."""
    file_system, fs_path = _resolve_file_system(path)
    with file_system.open_input_stream(fs_path, compression=None) as stream:
        return stream.read()


def open_file(path: str) -> NativeFile:
    """Open a file for random-access reads."""
    file_system, fs_path = _resolve_file_system(path)
    return file_system.open_input_file(fs_path)


def write_file_atomically(path: str, parts: Iterable[bytes]) -> None:
    """Write a file atomically to an existing folder, so a crash never leaves a partial file at ``path``."""
    file_system, fs_path = _resolve_file_system(path)
    temp_path = posixpath.join(posixpath.dirname(fs_path), f".{uuid.uuid4().hex}.part")
    with file_system.open_output_stream(temp_path, compression=None) as stream:
        for part in parts:
            stream.write(part)
    file_system.move(temp_path, fs_path)


def move(source: str, target: str) -> None:
    """Move a file or folder within one file system."""
    file_system, fs_path = _resolve_file_system(source)
    file_system.move(fs_path, _resolve_file_system(target)[1])


class ManagedFolder:
    """A uniquely named folder for exclusive use. These are the only folders this package ever deletes."""

    def __init__(self, parent: str, prefix: str):
        self.path = f"{parent}/{prefix}-{uuid.uuid4().hex}"

    def remove(self) -> None:
        """Delete the folder and its contents if it exists."""
        if exists(self.path):
            file_system, fs_path = _resolve_file_system(self.path)
            file_system.delete_dir(fs_path)


def _default_file_system(spark: SparkSession) -> str:
    app_id = spark.sparkContext.applicationId
    if app_id not in _default_file_systems:
        _default_file_systems[app_id] = spark.sql("SET fs.defaultFS").first()["value"]
    return _default_file_systems[app_id]


def _resolve_file_system(path: str) -> tuple[fs.FileSystem, str]:
    if urlsplit(path).scheme in ("", "file"):
        return fs.LocalFileSystem(), strip_scheme(path)
    return fs.FileSystem.from_uri(re.sub("^s3[an]:", "s3:", path))
