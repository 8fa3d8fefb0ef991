"""Making the package importable on executors for functions that run in Python.

Most of the library is DataFrame expressions that run in the JVM.  Python data sources and Arrow
functions must import this package on the executors; it is zipped once per application in the
driver's own temporary folder, from where Spark serves it to them.
"""

from __future__ import annotations

import os
import tempfile
import zipfile

from pyspark.sql import SparkSession

_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Add a zip of the package to the executors' Python path, once per application."""
    sc = spark.sparkContext
    if sc.applicationId in _SHIPPED:
        return
    package = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    target = os.path.join(tempfile.mkdtemp(prefix="chemfold-"), "chemfold.zip")
    with zipfile.ZipFile(target, "w") as archive:
        for base, _, files in os.walk(package):
            for name in sorted(files):
                if name.endswith((".py", ".sql")):
                    path = os.path.join(base, name)
                    archive.write(path, os.path.relpath(path, os.path.dirname(package)))
    sc.addPyFile(target)
    _SHIPPED.add(sc.applicationId)
