"""Makes this package importable by Python tasks, wherever the application was started."""

from __future__ import annotations

import threading
import zipfile
from pathlib import Path

from pyspark import SparkFiles
from pyspark.sql import SparkSession

_lock = threading.Lock()


def ship_package(spark: SparkSession) -> None:
    """Zip the package and distribute it to the executors, once per application.

    Does nothing if the package was imported from an archive, as with ``--py-files``.
    """
    package_dir = Path(__file__).parent
    zip_path = Path(SparkFiles.getRootDirectory()) / "bundles" / "bipush-tasks.zip"
    with _lock:
        if zip_path.exists() or not package_dir.is_dir():
            return
        zip_path.parent.mkdir(parents=True, exist_ok=True)
        with zipfile.ZipFile(zip_path, "w", strict_timestamps=False) as archive:
            for module in package_dir.rglob("*.py"):
                archive.write(module, module.relative_to(package_dir.parent))
        spark.sparkContext.addPyFile(str(zip_path))
