"""File and directory utilities for any file system that Spark supports."""

from __future__ import annotations

import re
from collections.abc import Iterator
from contextlib import closing
from dataclasses import dataclass
from functools import partial
from urllib.parse import quote, unquote, urlparse

from py4j.java_gateway import JavaObject
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession

from tripline.session import run_concurrently, new_scratch_path

# Maps Hadoop URI schemes to their Arrow equivalents where the two differ.
_ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}


@dataclass(frozen=True)
class FileEntry:
    """Metadata for a file or subdirectory in a directory listing."""

    name: str
    path: str
    is_folder: bool
    size: int
    modified_millis: int

    @property
    def is_blank_file(self) -> bool:
        """Whether the entry is a zero-byte file."""
        return not self.is_folder and self.size == 0

    @property
    def pattern(self) -> str:
        """The glob-escaped path to pass to Spark readers."""
        return escape_glob(self.path)


def escape_glob(path: str) -> str:
    """Escape a path so that readers do not treat any of its characters as wildcards."""
    return re.sub(r"([*?\[\]{}\\])", r"\\\1", path)


def _resolve_hadoop_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for a path."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def get_uri_prefix(spark: SparkSession, folder: str) -> str:
    """Return the URI path prefix shared by all files under a directory."""
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    return fs.makeQualified(hadoop_path).toUri().getRawPath().rstrip("/") + "/"


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its file system scheme."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def resolve_arrow_path(qualified_path: str) -> tuple[FileSystem, str]:
    """Return the Arrow file system and path for a result of ``qualify_path``."""
    scheme, _, rest = qualified_path.partition(":")
    return FileSystem.from_uri(
        f"{_ARROW_SCHEMES.get(scheme, scheme)}:{quote(rest, safe='/:@')}"
    )


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at the path."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def touch(spark: SparkSession, *paths: str) -> None:
    """Create empty marker files and their parent directories if they do not exist."""
    resolved_paths = [_resolve_hadoop_path(spark, path) for path in paths]
    run_concurrently(
        spark,
        [partial(fs.createNewFile, hadoop_path) for fs, hadoop_path in resolved_paths],
    )


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Create or overwrite a small text file."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    with closing(fs.create(hadoop_path)) as stream:
        stream.write(text.encode())


def read_text(spark: SparkSession, path: str) -> str:
    """Return the contents of a small text file."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    with closing(fs.open(hadoop_path)) as stream:
        return stream.readAllBytes().decode()


def ensure_dir(spark: SparkSession, path: str) -> None:
    """Create a directory if it does not exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    fs.mkdirs(hadoop_path)


def _iter_entries(
    spark: SparkSession, folder: str, markers: bool = False
) -> Iterator[FileEntry]:
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    for status in fs.listStatus(hadoop_path) if fs.exists(hadoop_path) else ():
        name = status.getPath().getName()
        if markers or not name.startswith(("_", ".")):
            metadata = (
                status.isDirectory(),
                status.getLen(),
                status.getModificationTime(),
            )
            yield FileEntry(name, f"{folder}/{name}", *metadata)


def list_folder(
    spark: SparkSession, folder: str, markers: bool = False
) -> list[FileEntry]:
    """Return a directory's entries sorted by name, or an empty list if it does not exist.

    Names starting with ``_`` or ``.`` are not data files and are skipped unless ``markers`` is set.
    """
    return sorted(_iter_entries(spark, folder, markers), key=lambda entry: entry.name)


def list_input_files(rows: DataFrame) -> list[FileEntry]:
    """Return the input files of a DataFrame."""

    def get_file_entry(uri: str) -> FileEntry:
        fs, hadoop_path = _resolve_hadoop_path(rows.sparkSession, unquote(uri))
        status = fs.getFileStatus(hadoop_path)
        metadata = False, status.getLen(), status.getModificationTime()
        return FileEntry(hadoop_path.getName(), unquote(uri), *metadata)

    return run_concurrently(
        rows.sparkSession, [partial(get_file_entry, uri) for uri in rows.inputFiles()]
    )


def any_entry(spark: SparkSession, folder: str) -> FileEntry | None:
    """Return an arbitrary entry that ``list_folder`` would list, or None if there are none."""
    return next(_iter_entries(spark, folder), None)


def require_safe_overwrite(rows: DataFrame, path: str) -> None:
    """Raise ``FileExistsError`` unless the path can safely be overwritten with ``rows``.

    Spark clears a directory before overwriting it, so the path must not contain the DataFrame's
    own input files or anything other than previous Spark output.
    """
    spark = rows.sparkSession
    if not exists(spark, path):
        return
    prefix = unquote(get_uri_prefix(spark, path))
    if any(
        unquote(urlparse(file).path).startswith(prefix) for file in rows.inputFiles()
    ):
        raise FileExistsError(
            f"{path} holds the input of the rows that are to replace it"
        )
    if not exists(spark, f"{path}/_SUCCESS"):
        for entry in list_folder(spark, path):
            if not (
                "=" in entry.name if entry.is_folder else entry.name.startswith("part-")
            ):
                raise FileExistsError(f"{path} is not a table: it holds {entry.name}")


def move(spark: SparkSession, source: str, target: str) -> None:
    """Move a file or directory within one file system. Never overwrites an existing target."""
    fs, source_path = _resolve_hadoop_path(spark, source)
    _, target_path = _resolve_hadoop_path(spark, target)
    if fs.exists(target_path):
        raise FileExistsError(target)
    if not fs.exists(target_path.getParent()):
        fs.mkdirs(target_path.getParent())
    if not fs.rename(source_path, target_path):
        raise OSError(f"could not move {source} to {target}")


class IterationState:
    """Checkpoints the state of an iterative job to the shared directory after each iteration.

    Each checkpoint is written to a new scratch directory before the previous one is deleted, so
    storage usage does not grow with the number of iterations.
    """

    def __init__(self) -> None:
        self._made: str | None = None

    def advance(self, state: DataFrame) -> DataFrame:
        """Checkpoint the state and read it back. Previously returned DataFrames become invalid."""
        spark = state.sparkSession
        checkpoint_dir = new_scratch_path(state.sparkSession, "pass")
        state.write.parquet(checkpoint_dir)
        if self._made:
            fs, previous_path = _resolve_hadoop_path(spark, self._made)
            fs.delete(previous_path, True)
        self._made = checkpoint_dir
        return spark.read.schema(state.schema).parquet(checkpoint_dir)
