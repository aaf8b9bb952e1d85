"""File listing and small-file I/O on any file system Spark supports. Never deletes files."""

import json
import re
import uuid
from datetime import datetime, timezone

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession

# Value for a file stream's maxFileAge. The default skips files over a week older than the latest.
ANY_AGE = "36500d"

_BYTE_ORDER_MARK = "\N{ZERO WIDTH NO-BREAK SPACE}"


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return ``path`` as an absolute path with its URI scheme."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that Spark's readers treat ``path`` literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


def new_subfolder(parent: str) -> str:
    """Generate a unique folder path under ``parent``."""
    return (
        f"{parent}/{datetime.now(timezone.utc):%Y%m%d-%H%M%S}-{uuid.uuid4().hex[:12]}"
    )


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at ``path``."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` is a regular file."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.isFile(hadoop_path)


def size(spark: SparkSession, folder: str) -> int:
    """Return the total size in bytes of all files under ``folder``."""
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    return fs.getContentSummary(hadoop_path).getLength()


def glob_paths(spark: SparkSession, pattern: str, last: int | None = None) -> list[str]:
    """Return the sorted paths matching a glob ``pattern``, optionally only the ``last`` N."""
    fs, hadoop_path = _get_fs_and_path(spark, pattern)
    statuses = fs.globStatus(hadoop_path) or []
    start = 0 if last is None else max(len(statuses) - last, 0)
    return [
        statuses[index].getPath().toString() for index in range(start, len(statuses))
    ]


def first_line(spark: SparkSession, path: str) -> str:
    """Return the first non-blank line of a UTF-8 file, or an empty string if there is none."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    stream_reader = _java_class(spark, "java.io.InputStreamReader")(
        fs.open(hadoop_path), "UTF-8"
    )
    reader = _java_class(spark, "java.io.BufferedReader")(stream_reader)
    try:
        lines = (
            line.removeprefix(_BYTE_ORDER_MARK) for line in iter(reader.readLine, None)
        )
        return next((line for line in lines if line.strip()), "")
    finally:
        reader.close()


def read_json(spark: SparkSession, path: str) -> dict:
    """Read a JSON file written by :func:`write_json`."""
    return json.loads(first_line(spark, path))


def write_json(spark: SparkSession, path: str, content: dict) -> None:
    """Atomically create a single-line JSON file."""
    write_bytes(spark, path, json.dumps(content, default=str).encode())


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Atomically create a small file."""
    temp_path = f"{path}.{uuid.uuid4().hex}.draft"
    fs, hadoop_path = _get_fs_and_path(spark, temp_path)
    output = fs.create(hadoop_path, False)
    try:
        output.write(content)
    finally:
        output.close()
    publish(spark, temp_path, path)


def publish(spark: SparkSession, draft: str, path: str) -> None:
    """Rename the temporary file or folder ``draft`` to ``path``, which must not already exist."""
    fs, target_path = _get_fs_and_path(spark, path)
    if fs.exists(target_path) or not fs.rename(
        _get_fs_and_path(spark, draft)[1], target_path
    ):
        raise FileExistsError(f"{path} was written by another run.")


def _get_fs_and_path(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    hadoop_path = _java_class(spark, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def _java_class(spark: SparkSession, name: str):
    return getattr(spark._jvm, name)
