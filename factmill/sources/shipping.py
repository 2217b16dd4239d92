"""Makes this package importable in Python workers on executors where it is not installed."""

from __future__ import annotations

import io
import threading
import weakref
import zipfile
from pathlib import Path

from pyspark import SparkContext
from pyspark.sql import SparkSession

from factmill.sources.files import TemporaryFolder
from factmill.sources.scratch import get_scratch_dir

_PACKAGE_DIR = Path(__file__).resolve().parents[1]
_ARCHIVE_NAME = "factmill-modules.zip"

_shipped_contexts: weakref.WeakSet[SparkContext] = weakref.WeakSet()
_lock = threading.Lock()


def ship_package(spark: SparkSession) -> None:
    """Distribute the package's modules to all current and future executors, once per application.

    Does nothing if the package was imported from an archive, as ``--py-files`` already shipped it.
    """
    with _lock:
        if spark.sparkContext in _shipped_contexts or not _PACKAGE_DIR.is_dir():
            return
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w") as archive:
            for module in sorted(_PACKAGE_DIR.rglob("*.py")):
                archive.writestr(
                    str(module.relative_to(_PACKAGE_DIR.parent)), module.read_bytes()
                )
        archive_dir = TemporaryFolder(spark, f"{get_scratch_dir(spark)}/code")
        archive_dir.publish(_ARCHIVE_NAME, buffer.getvalue())
        spark.sparkContext.addPyFile(f"{archive_dir.path}/{_ARCHIVE_NAME}")
        _shipped_contexts.add(spark.sparkContext)
