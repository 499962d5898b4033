"""Distribution of this library to the executors, for steps that run Python code on them."""

import io
import threading
import zipfile
from pathlib import Path

from pyspark.sql import SparkSession

import scrubwell
from scrubwell.sources.scratch import get_scratch_folder

_applications_with_library: set[str] = set()
_distribution_lock = threading.Lock()


def distribute_library(spark: SparkSession) -> None:
    """Make this library importable on the executors, even if it is not installed there."""
    package_dir = Path(scrubwell.__file__).parent
    app_id = spark.sparkContext.applicationId
    with _distribution_lock:
        # If the library was loaded from an archive, --py-files has already distributed it.
        if app_id in _applications_with_library or not package_dir.is_dir():
            return
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w") as archive:
            for py_file in package_dir.rglob("*.py"):
                archive.writestr(
                    str(py_file.relative_to(package_dir.parent)), py_file.read_bytes()
                )
        scratch_dir = get_scratch_folder(spark)
        zip_path = scratch_dir / f"{scratch_dir.name}.zip"
        zip_path.write_bytes(buffer.getvalue())
        spark.sparkContext.addPyFile(zip_path.uri)
        _applications_with_library.add(app_id)
