"""Spark session helpers; cluster sizing is left to ``spark-submit``."""

import io
import os
import weakref
import zipfile
from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import suppress
from pathlib import Path
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.errors import PySparkRuntimeError
from pyspark.sql import SparkSession

from tonewatch.sources import storage

Item = TypeVar("Item")
Result = TypeVar("Result")

_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    # Recording the Python call site of every expression costs more than building it.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Applied only to local sessions, meaning those not started by ``spark-submit``.
_LOCAL_SETTINGS = {
    "spark.sql.shuffle.partitions": str(os.cpu_count() or 1),
    "spark.ui.enabled": "false",
}

CONCURRENT_JOBS = 4

_contexts_with_library = weakref.WeakSet()


def get_or_create_session(
    app_name: str, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Return the active session unchanged, or create one with ``settings``."""
    with suppress(PySparkRuntimeError):
        return SparkSession.active()
    is_spark_submit = "PYSPARK_GATEWAY_PORT" in os.environ
    defaults = _SETTINGS if is_spark_submit else _SETTINGS | _LOCAL_SETTINGS
    builder = SparkSession.builder.appName(app_name).config(
        map=defaults | dict(settings or {})
    )
    return builder.getOrCreate()


def ship_library(spark: SparkSession) -> None:
    """Distribute this package once per SparkContext, so Python workers need not install it.

    Skipped if the package was loaded from an archive, as ``--py-files`` already distributed it.
    """
    context = spark.sparkContext
    package_dir = Path(__file__).parent
    if context in _contexts_with_library or not package_dir.is_dir():
        return
    zip_buffer = io.BytesIO()
    with zipfile.ZipFile(zip_buffer, "w", strict_timestamps=False) as archive:
        for module in package_dir.rglob("*.py"):
            archive.write(module, module.relative_to(package_dir.parent))
    path = f"{storage.scratch_path(spark, package_dir.name)}.zip"
    storage.write_new_file(spark, path, zip_buffer.getvalue())
    context.addPyFile(path)
    _contexts_with_library.add(context)


def run_concurrently(
    spark: SparkSession, func: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run ``func`` on each item in a thread pool, so short stages of independent jobs overlap."""
    with ThreadPoolExecutor(CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(func), item) for item in items
        ]
        return [future.result() for future in futures]
