"""Distribute this package to executors that do not have it installed."""

import io
import zipfile
from pathlib import Path
from threading import Lock
from uuid import uuid4
from weakref import WeakSet

from pyspark import SparkContext
from pyspark.sql import SparkSession

from strongroom.sources import folders

_shipped_contexts: WeakSet[SparkContext] = WeakSet()
_shipping_lock = Lock()


def ship_package(spark: SparkSession) -> None:
    """Send the package source to all current and future executors, once per application.

    Skipped if the package was imported from an archive, as ``--py-files`` already distributed it.
    """
    context = spark.sparkContext
    package_dir = Path(__file__).parent
    with _shipping_lock:
        if context not in _shipped_contexts and package_dir.is_dir():
            zip_path = (
                f"{folders.ScratchFolder(spark, 'source').path}/{uuid4().hex}.zip"
            )
            folders.create(spark, zip_path, _zip_package(package_dir))
            context.addPyFile(folders.as_uri(spark, zip_path))
            _shipped_contexts.add(context)


def _zip_package(package_dir: Path) -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for source_file in sorted(package_dir.rglob("*.py")):
            archive.writestr(
                source_file.relative_to(package_dir.parent).as_posix(),
                source_file.read_bytes(),
            )
    return buffer.getvalue()
