"""Helpers for distributing this package to executors that do not have it installed."""

import gc
import io
import uuid
import zipfile
from functools import cache
from pathlib import Path

from pyspark.sql import SparkSession

import kerbline
from kerbline.sources.folders import resolve_hadoop_path, join_path, get_checkpoint_dir

_ARCHIVE_PREFIX = "kerbline-code-"


def ship_package(spark: SparkSession) -> None:
    """Zip the package and ship it to the executors once. A package imported from an archive is already available."""
    sc = spark.sparkContext
    package_dir = Path(kerbline.__file__).parent
    if not package_dir.is_dir() or any(
        _ARCHIVE_PREFIX in name for name in sc.listFiles
    ):
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as zip_file:
        for source_file in package_dir.rglob("*.py"):
            zip_file.writestr(
                source_file.relative_to(package_dir.parent).as_posix(),
                source_file.read_bytes(),
            )

    file_system, path = resolve_hadoop_path(
        spark,
        join_path(
            get_checkpoint_dir(spark), f"{_ARCHIVE_PREFIX}{uuid.uuid4().hex}.zip"
        ),
    )
    stream = file_system.create(path)
    try:
        stream.write(buffer.getvalue())
    finally:
        stream.close()
    sc.addPyFile(file_system.makeQualified(path).toString())


@cache
def freeze_imports() -> None:
    """Stop the worker's garbage collector from rescanning imported modules after every task. Call inside a task."""
    gc.freeze()
