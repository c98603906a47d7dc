"""File utilities for any Hadoop-compatible file system accessible from the Spark session."""

import re
import uuid
from typing import NamedTuple

from pyspark.sql import SparkSession

# Matches the top-level entries that a completed or interrupted Spark write leaves in its output directory.
SPARK_OUTPUT_PATTERN = re.compile(
    r"part-\d+-|reading_date=|_SUCCESS$|_temporary$|\.spark-staging-"
)


class FileEntry(NamedTuple):
    """A directory entry. ``uri_name`` is the last two path segments, URI-encoded as in ``_metadata.file_path``."""

    name: str
    uri_name: str
    is_file: bool
    n_bytes: int | None
    modified_ms: int


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def stored_bytes(spark: SparkSession, path: str) -> int:
    """Return the size in bytes of a file, or of everything under a directory."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def get_file_size(spark: SparkSession, path: str) -> int:
    """Return the size in bytes of a file, or 0 for a directory without listing its contents."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    status = fs.getFileStatus(hadoop_path)
    return status.getLen() if status.isFile() else 0


def list_names(spark: SparkSession, directory: str) -> list[str]:
    """Return the sorted names of a directory's direct children, or an empty list if it does not exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, directory)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def list_entries(spark: SparkSession, directory: str) -> list[FileEntry]:
    """List a directory's direct children, sorted by name. Unlike a Spark scan, this includes zero-byte files."""
    fs, hadoop_path = _resolve_hadoop_path(spark, directory)
    entries = []
    for status in fs.listStatus(hadoop_path):
        path = status.getPath()
        uri_name = "/".join(path.toUri().getRawPath().split("/")[-2:])
        entries.append(
            FileEntry(
                path.getName(),
                uri_name,
                status.isFile(),
                status.getLen(),
                status.getModificationTime(),
            )
        )
    return sorted(entries)


def get_entry(spark: SparkSession, directory: str, name: str) -> FileEntry:
    """Return the entry for one file without listing its directory. ``n_bytes`` is None if the file is missing."""
    path = f"{directory}/{name}"
    return (
        list_entries(spark, path)[0]
        if exists(spark, path)
        else FileEntry(name, name, True, None, 0)
    )


def read_first_line(spark: SparkSession, path: str) -> str | None:
    """Return a UTF-8 file's first line without the byte-order mark or line ending, or None for a zero-byte file."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        reader = getattr(spark._jvm, "java.io.InputStreamReader")(stream, "UTF-8")
        line = getattr(spark._jvm, "java.io.BufferedReader")(reader).readLine()
    finally:
        stream.close()
    return line if line is None else line.removeprefix("\ufeff")


def publish_line(spark: SparkSession, path: str, line: str) -> None:
    """Atomically create a single-line file. Raise ``FileExistsError`` instead of overwriting an existing file."""
    parent_dir = path.rpartition("/")[0]
    fs, target_path = _resolve_hadoop_path(spark, path)
    _, temp_path = _resolve_hadoop_path(
        spark, f"{parent_dir}/_draft-{uuid.uuid4().hex}"
    )
    stream = fs.create(temp_path, False)
    try:
        stream.write(f"{line}\n".encode())
    finally:
        stream.close()
    if fs.exists(target_path) or not fs.rename(temp_path, target_path):
        raise FileExistsError(path)


def check_safe_to_overwrite(spark: SparkSession, path: str) -> None:
    """Raise if ``path`` contains anything other than previous Spark output, since an overwrite would delete it."""
    unexpected_names = [
        name for name in list_names(spark, path) if not SPARK_OUTPUT_PATTERN.match(name)
    ]
    if unexpected_names:
        raise FileExistsError(
            f"Will not overwrite {path}: {unexpected_names[0]} is not the output of an earlier run."
        )


class ScratchDirectory:
    """A uniquely named directory owned by the current run. These are the only directories a run ever deletes."""

    def __init__(self, spark: SparkSession, parent: str, label: str):
        self.spark = spark
        self.name = f"{label}-{uuid.uuid4().hex}"
        self.path = f"{parent.rstrip('/')}/{self.name}"

    def remove(self) -> None:
        fs, hadoop_path = _resolve_hadoop_path(self.spark, self.path)
        fs.delete(hadoop_path, True)


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that Spark readers treat the path literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)
