"""Directory utilities for the cluster's shared file system.

Spark reads and writes the bulk data. Small metadata files go through PyArrow file systems
instead, because Python tasks cannot access Spark's Hadoop file systems.
"""

from __future__ import annotations

import atexit
import logging
import re
import tempfile
import uuid
from contextlib import suppress
from dataclasses import dataclass
from functools import cache

from pyarrow import NativeFile, fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from bipush.errors import OptionError

logger = logging.getLogger(__name__)

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_URI = re.compile(r"(?:(?P<scheme>[a-z][a-z0-9]*):(?://(?P<host>[^/]*))?)?(?P<path>.*)")
_ARROW_SCHEMES = {"s3a": "s3"}


@cache
def _get_file_system(scheme: str | None, host: str | None) -> tuple[fs.FileSystem, str]:
    if scheme in (None, "file"):
        return fs.LocalFileSystem(), ""
    root_uri = f"{_ARROW_SCHEMES.get(scheme, scheme)}://{host or ''}/"
    try:
        file_system, root = fs.FileSystem.from_uri(root_uri)
    except ValueError as error:
        raise OptionError(
            f"PyArrow cannot open {root_uri}; name a mount of it as file:"
        ) from error
    return file_system, root.rstrip("/")


def _resolve_uri(uri: str) -> tuple[fs.FileSystem, str]:
    parts = _URI.fullmatch(uri)
    file_system, root = _get_file_system(parts["scheme"], parts["host"])
    return file_system, root + parts["path"]


@dataclass(frozen=True)
class Folder:
    """A directory accessible from every node in the cluster. It may not exist yet."""

    uri: str

    @staticmethod
    def at(spark: SparkSession, path: str) -> Folder:
        """Resolve ``path``, which may omit its scheme, using Spark's Hadoop configuration."""
        hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(str(path))
        file_system = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
        return Folder(file_system.makeQualified(hadoop_path).toString())

    def __truediv__(self, name: object) -> Folder:
        return Folder(f"{self.uri}/{name}")

    def new_child(self, prefix: str) -> Folder:
        """Return a uniquely named subdirectory without creating it."""
        return self / f"{prefix}-{uuid.uuid4().hex}"

    def create(self) -> Folder:
        file_system, path = _resolve_uri(self.uri)
        file_system.create_dir(path)
        return self

    def entries(self) -> list[fs.FileInfo]:
        file_system, path = _resolve_uri(self.uri)
        return file_system.get_file_info(fs.FileSelector(path, allow_not_found=True))

    def has(self, name: str) -> bool:
        file_system, path = _resolve_uri(self.uri)
        return file_system.get_file_info(f"{path}/{name}").type != fs.FileType.NotFound

    def open(self, name: str) -> NativeFile:
        file_system, path = _resolve_uri(self.uri)
        return file_system.open_input_file(f"{path}/{name}")

    def open_new(self, name: str) -> NativeFile:
        file_system, path = _resolve_uri(self.uri)
        return file_system.open_output_stream(f"{path}/{name}")

    def read(self, name: str) -> bytes | None:
        """Return the contents of a file, or ``None`` if it does not exist."""
        file_system, path = _resolve_uri(self.uri)
        try:
            with file_system.open_input_stream(f"{path}/{name}") as file:
                return file.read()
        except FileNotFoundError:
            return None

    def write(self, name: str, *parts: bytes, compression: str | None = None) -> None:
        """Write a file atomically. Readers never see a partial file, even if this process dies."""
        file_system, path = _resolve_uri(self.create().uri)
        temp_path = f"{path}/.{uuid.uuid4().hex}"
        with file_system.open_output_stream(temp_path, compression) as file:
            for part in parts:
                file.write(part)
        file_system.move(temp_path, f"{path}/{name}")

    def move_to(self, destination: Folder) -> None:
        file_system, path = _resolve_uri(self.uri)
        file_system.move(path, _resolve_uri(destination.uri)[1])


class ScratchFolder:
    """A new directory for intermediate files. This library deletes no other directories."""

    def __init__(self, parent: Folder, prefix: str):
        self._folder = parent.new_child(prefix).create()

    @property
    def folder(self) -> Folder:
        return self._folder

    def discard(self) -> None:
        """Delete the directory. Failures are only logged, so they never fail a write or mask its error."""
        file_system, path = _resolve_uri(self._folder.uri)
        try:
            with suppress(FileNotFoundError):
                file_system.delete_dir(path)
        except OSError as error:
            logger.warning("Could not remove %s: %s", self._folder.uri, error)

    def __enter__(self) -> Folder:
        return self._folder

    def __exit__(self, *error: object) -> None:
        self.discard()


def get_shared_folder(spark: SparkSession) -> Folder:
    """This application's part of the folder that ``spark.checkpoint.dir`` names.

    Only a single-machine session may leave the setting out, and then gets a temporary folder.
    """
    sc = spark.sparkContext
    root = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if not root:
        if not re.fullmatch(r"local(\[.*\])?", sc.master):
            raise OptionError(
                f"'{SHARED_FOLDER_SETTING}' must name a folder all executors share"
            )
        root = _get_local_temp_dir()
    return Folder.at(spark, root) / f"bipush-{sc.applicationId}"


def new_temp_folder(spark: SparkSession, prefix: str) -> Folder:
    """Return a unique directory that is kept until application exit, for lazily read data."""
    return _get_application_scratch(get_shared_folder(spark)).folder.new_child(prefix)


def materialize(df: DataFrame, folder: Folder | None = None) -> DataFrame:
    """Write ``df`` to Parquet and read it back, so it is computed once and survives executor loss.

    Unless ``folder`` is given, the files are deleted when the application exits.
    """
    spark = df.sparkSession
    folder = folder or new_temp_folder(spark, "table")
    df.write.parquet(folder.uri)
    return read_materialized(spark, folder, df.schema)


def read_materialized(
    spark: SparkSession, folder: Folder, schema: StructType | None = None
) -> DataFrame:
    """Read a table written by ``materialize`` in this or an earlier application."""
    # The session may be configured to skip missing or corrupt files, which would lose rows here.
    reader = spark.read.options(ignoreMissingFiles=False, ignoreCorruptFiles=False)
    return reader.load(folder.uri, "parquet", schema)


@cache
def _get_local_temp_dir() -> str:
    return tempfile.mkdtemp(prefix="bipush-")


@cache
def _get_application_scratch(shared_dir: Folder) -> ScratchFolder:
    scratch = ScratchFolder(shared_dir, "temporary")
    atexit.register(scratch.discard)
    return scratch
