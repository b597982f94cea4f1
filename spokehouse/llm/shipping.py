"""Distribution of this package to the executors, which need to import parts of it."""

import io
import zipfile
from importlib.resources import files
from importlib.resources.abc import Traversable
from threading import Lock
from weakref import WeakSet

from pyspark.sql import SparkSession

from spokehouse.sources import folders

_PACKAGE_NAME = "spokehouse"
_supplied, _lock = WeakSet(), Lock()


def ship_package(spark: SparkSession) -> None:
    """Zip the package's modules and register them with ``addPyFile``, once per SparkContext.

    Executors that start later also receive the archive.
    """
    with _lock:
        if spark.sparkContext in _supplied:
            return
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w") as archive:
            _add_modules(archive, files(_PACKAGE_NAME), _PACKAGE_NAME)
        path = f"{folders.create_temp_folder(spark, 'package')}/{_PACKAGE_NAME}-modules.zip"
        folders.write_bytes(spark, path, buffer.getvalue())
        spark.sparkContext.addPyFile(folders.qualify_path(spark, path))
        _supplied.add(spark.sparkContext)


def _add_modules(archive: zipfile.ZipFile, folder: Traversable, prefix: str) -> None:
    for entry in folder.iterdir():
        if entry.is_dir():
            _add_modules(archive, entry, f"{prefix}/{entry.name}")
        elif entry.name.endswith(".py"):
            archive.writestr(f"{prefix}/{entry.name}", entry.read_bytes())
