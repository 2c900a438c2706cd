"""Distribute this package to executors for jobs whose tasks run Python code."""

from __future__ import annotations

import io
import uuid
import weakref
import zipfile
from pathlib import Path

from pyspark.sql import SparkSession

from desklens.sources.scratch import scratch_folder

_SHIPPED: weakref.WeakSet = weakref.WeakSet()


def ship_library(spark: SparkSession) -> None:
    """Make this library importable on the executors, once per application."""
    sc = spark.sparkContext
    package_dir = Path(__file__).resolve().parent
    if sc in _SHIPPED or not package_dir.is_dir():
        return  # A package imported from an archive was already distributed via --py-files.
    zip_buffer = io.BytesIO()
    with zipfile.ZipFile(zip_buffer, "w", strict_timestamps=False) as archive:
        for source_file in sorted(package_dir.rglob("*.py")):
            archive.write(source_file, source_file.relative_to(package_dir.parent))
    zip_location = (
        scratch_folder(spark, "library") / f"{package_dir.name}-{uuid.uuid4().hex}.zip"
    )
    zip_location.create(zip_buffer.getvalue())
    sc.addPyFile(zip_location.uri)
    _SHIPPED.add(sc)
