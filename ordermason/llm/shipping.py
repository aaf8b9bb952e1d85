"""Distribute this library to executors so it does not need to be installed on them."""

import io
import threading
import zipfile
from pathlib import Path

from pyspark.sql import SparkSession

from ordermason.session import scratch_folder
from ordermason.sources import files

_PACKAGE = Path(__file__).parents[1]
_ARCHIVE = f"{_PACKAGE.name}-tasks.zip"
_LOCK = threading.Lock()


def ship_library(spark: SparkSession) -> None:
    """Make the library importable on executors, once per application.

    This is a no-op if the library is already loaded from an archive, as with ``--py-files``.
    """
    context = spark.sparkContext
    with _LOCK:
        if not _PACKAGE.is_dir() or any(
            name.endswith(_ARCHIVE) for name in context.listFiles
        ):
            return
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w") as archive:
            for module in _PACKAGE.rglob("*.py"):
                name = module.relative_to(_PACKAGE.parent).as_posix()
                archive.writestr(name, module.read_bytes())
        path = f"{scratch_folder(spark)}/{_ARCHIVE}"
        files.write_bytes(spark, path, buffer.getvalue())
        context.addPyFile(path)
