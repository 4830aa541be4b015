"""List directories and manage small marker files through the Hadoop FileSystem API that Spark uses for tables."""

from __future__ import annotations

import threading
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

_LISTING_PARALLELISM_KEY = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
# The session configuration is shared across threads.
_LISTING_LOCK = threading.RLock()


def _resolve_path(spark: SparkSession, location: str):
    path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def join_path(location: str, *names: str) -> str:
    """Append path segments to ``location``."""
    return "/".join([location.rstrip("/"), *names])


def is_hidden(name: str) -> bool:
    """Return whether Spark skips a file with this name when reading a directory."""
    return name.startswith(("_", "."))


def list_names(spark: SparkSession, location: str) -> list[str]:
    """Return a directory's sorted entry names. A missing path has no entries, and a file lists only itself."""
    file_system, path = _resolve_path(spark, location)
    if not file_system.exists(path):
        return []
    return sorted(status.getPath().getName() for status in file_system.listStatus(path))


def first_data_file(spark: SparkSession, location: str) -> str | None:
    """Return the name of the first non-hidden file found at or under ``location``, without a full listing."""
    file_system, path = _resolve_path(spark, location)
    if not file_system.exists(path):
        return None
    entries = file_system.listStatusIterator(path)
    while entries.hasNext():
        entry = entries.next()
        name = entry.getPath().getName()
        if is_hidden(name):
            continue
        file_name = (
            name
            if entry.isFile()
            else first_data_file(spark, entry.getPath().toString())
        )
        if file_name:
            return file_name
    return None


@contextmanager
def batched_listing(spark: SparkSession) -> Iterator[None]:
    """Temporarily limit partition discovery to two tasks per core, unless its parallelism is already configured.

    By default Spark starts a task per subdirectory, which costs far more than listing a stock's single file.
    """
    with _LISTING_LOCK:
        if spark.conf.get(_LISTING_PARALLELISM_KEY, None):
            yield
            return
        spark.conf.set(
            _LISTING_PARALLELISM_KEY, 2 * spark.sparkContext.defaultParallelism
        )
        try:
            yield
        finally:
            spark.conf.unset(_LISTING_PARALLELISM_KEY)


def no_checksum_options(spark: SparkSession, location: str) -> dict[str, str]:
    """Return writer options that disable ``.crc`` files on the local file system. Other file systems need none.

    Creating a checksum file costs as much as creating the small data file itself.
    """
    file_system, _ = _resolve_path(spark, location)
    if file_system.getUri().getScheme() != "file":
        return {}
    return {
        "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
        "fs.file.impl.disable.cache": "true",
    }


def fingerprint(spark: SparkSession, location: str) -> tuple[int, int] | None:
    """Return the file count and a hash of the file paths, sizes and modification times, for change detection."""
    file_system, path = _resolve_path(spark, location)
    if not file_system.exists(path):
        return None
    files_df = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", True)
        .load(location)
    )
    return tuple(
        files_df.agg(
            F.count("*"), F.bit_xor(F.xxhash64("path", "length", "modificationTime"))
        ).first()
    )


def require_replaceable(
    spark: SparkSession, location: str, extension: str, partitioned_by: str = ""
) -> None:
    """Raise if ``location`` contains anything but table output, so a mistyped path cannot overwrite other data."""
    for name in list_names(spark, location):
        is_part_file = name.startswith("part-") and name.endswith(extension)
        if partitioned_by and name.startswith(f"{partitioned_by}="):
            require_replaceable(spark, join_path(location, name), extension)
        elif (
            not is_part_file
            and name not in ("_SUCCESS", "_temporary")
            and not name.endswith(".crc")
        ):
            raise FileExistsError(
                f"{location} holds {name}, which is not part of a {extension} table"
            )


def write_bytes(spark: SparkSession, location: str, content: bytes) -> None:
    """Write a small binary file."""
    file_system, path = _resolve_path(spark, location)
    stream = file_system.create(path, True)
    try:
        stream.write(content)
    finally:
        stream.close()


def write_text(spark: SparkSession, location: str, text: str) -> None:
    """Write a small text file."""
    write_bytes(spark, location, text.encode())


def rename(spark: SparkSession, written: str, location: str) -> None:
    """Move the file at ``written`` to its final ``location``."""
    file_system, path = _resolve_path(spark, location)
    if not file_system.rename(_resolve_path(spark, written)[1], path):
        raise FileExistsError(location)


def publish_text(spark: SparkSession, location: str, text: str) -> None:
    """Create a small text file atomically by writing a temporary file and renaming it."""
    temp_path = f"{location}.draft"
    write_text(spark, temp_path, text)
    rename(spark, temp_path, location)


def read_text(spark: SparkSession, location: str) -> str | None:
    """Read a small text file, or return None if it does not exist."""
    file_system, path = _resolve_path(spark, location)
    if not file_system.exists(path):
        return None
    stream = file_system.open(path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def make_folder(
    spark: SparkSession, location: str, temporary: bool = False
) -> Callable[[], None]:
    """Create a directory and return a callback that deletes it. Raise if the path already exists.

    A ``temporary`` directory is also deleted on application exit.
    """
    file_system, path = _resolve_path(spark, location)
    if file_system.exists(path):
        raise FileExistsError(location)
    file_system.mkdirs(path)
    if temporary:
        file_system.deleteOnExit(path)

    def cleanup() -> None:
        file_system.delete(path, True)
        file_system.cancelDeleteOnExit(path)

    return cleanup
