"""Distributes the library's Python code to executors."""

import functools
import io
import threading
import zipfile
from pathlib import Path

from pyspark.sql import SparkSession

from wardlens.sources.folders import Folder
from wardlens.sources.scratch import new_scratch_path

_shipped_app_ids: set[str] = set()
_shipping_lock = threading.Lock()


def ship_library(spark: SparkSession) -> None:
    """Make the library importable on executors where it is not installed, once per application."""
    package = Path(__file__).resolve().parents[1]
    context = spark.sparkContext
    with _shipping_lock:
        # If the package is not a directory, it came from an archive spark-submit already shipped.
        if package.is_dir() and context.applicationId not in _shipped_app_ids:
            parent_dir, _, archive_name = new_scratch_path(spark).rpartition("/")
            Folder(context, parent_dir).create_file(
                f"{archive_name}.zip", _build_archive(package)
            )
            context.addPyFile(f"{parent_dir}/{archive_name}.zip")
            _shipped_app_ids.add(context.applicationId)


@functools.cache
def _build_archive(package: Path) -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for module in sorted(package.rglob("*.py")):
            archive.writestr(
                module.relative_to(package.parent).as_posix(), module.read_bytes()
            )
    return buffer.getvalue()
