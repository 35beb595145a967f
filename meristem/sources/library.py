"""Distribute this library's Python code to Spark executors."""

import io
import zipfile
from pathlib import Path

from pyspark.sql import SparkSession

import meristem
from meristem.sources import folders

_shipped_applications: set[str] = set()


def ship_library(spark: SparkSession) -> None:
    """Ship the library to executors once per application, so it need not be installed on them."""
    sc = spark.sparkContext
    if sc.applicationId in _shipped_applications:
        return
    package_dir = Path(meristem.__file__).parent
    zip_buffer = io.BytesIO()
    with zipfile.ZipFile(zip_buffer, "w") as archive:
        for source in package_dir.rglob("*.py"):
            archive.writestr(
                source.relative_to(package_dir.parent).as_posix(), source.read_bytes()
            )
    path = f"{folders.scratch_folder(spark, 'library')}.zip"
    folders.write_bytes(spark, path, zip_buffer.getvalue())
    sc.addPyFile(folders.qualify_path(spark, path))
    _shipped_applications.add(sc.applicationId)
