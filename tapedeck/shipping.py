"""Distribute this package to the executors' Python workers."""

import io
import threading
import uuid
import zipfile
from pathlib import Path
from weakref import WeakSet

from pyspark import SparkContext
from pyspark.sql import SparkSession

from tapedeck.storage.files import Location
from tapedeck.storage.scratch import get_checkpoint_dir

_shipped_contexts: WeakSet[SparkContext] = WeakSet()
_shipping_lock = threading.Lock()


def ship_library(spark: SparkSession) -> None:
    """Make this package importable in tasks, whether or not it is installed on the executors."""
    package_dir = Path(__file__).parent
    with _shipping_lock:
        if spark.sparkContext in _shipped_contexts or not package_dir.is_dir():
            return
        zip_buffer = io.BytesIO()
        with zipfile.ZipFile(zip_buffer, "w", strict_timestamps=False) as archive:
            for module in sorted(package_dir.rglob("*.py")):
                archive.write(module, module.relative_to(package_dir.parent))
        # Executors added later also fetch the archive, so it must outlive every scratch scope.
        folder = Location(
            spark, f"{get_checkpoint_dir(spark)}/tapedeck-code-{uuid.uuid4().hex}"
        ).make_temporary_folder()
        zip_path = f"{folder.path}/tapedeck-{uuid.uuid4().hex}.zip"
        Location(spark, zip_path).write_bytes(zip_buffer.getvalue())
        spark.sparkContext.addPyFile(zip_path)
        _shipped_contexts.add(spark.sparkContext)
