"""Distribution of this package to executors, for jobs that run Python code in their tasks."""

from functools import lru_cache
from io import BytesIO
from pathlib import Path
from zipfile import ZipFile

from pyspark.sql import SparkSession

from tallyhouse.sources.files import HadoopFileSystem
from tallyhouse.sources.scratch import new_scratch_path

_PACKAGE_DIR = Path(__file__).parent


@lru_cache(maxsize=1)
def ship_package(spark: SparkSession) -> None:
    """Zip the package into the shared scratch directory and distribute it to executors, once per session.

    No-op if the package was imported from a zip file, since ``--py-files`` has already distributed it.
    """
    if not _PACKAGE_DIR.is_dir():
        return
    zip_buffer = BytesIO()
    with ZipFile(zip_buffer, "w", strict_timestamps=False) as archive:
        for module_path in sorted(_PACKAGE_DIR.rglob("*.py")):
            archive.write(module_path, module_path.relative_to(_PACKAGE_DIR.parent))
    zip_path = f"{new_scratch_path(spark, 'package')}.zip"
    HadoopFileSystem(spark, zip_path).write_bytes(zip_path, zip_buffer.getvalue())
    spark.sparkContext.addPyFile(zip_path)
