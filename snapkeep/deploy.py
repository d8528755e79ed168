"""Shipping this package to the executors' Python workers.

Python functions that run in tasks (the pandas batch transform, the paged
REST reader) are imported by the workers. On a cluster where the package is
not installed on every node, ``ship_to_executors`` zips it and adds it with
``SparkContext.addPyFile``.
"""

from __future__ import annotations

import os
import tempfile
import zipfile

from pyspark.sql import SparkSession

_SHIPPED: set[str] = set()


def ship_to_executors(spark: SparkSession) -> str | None:
    """Zip the package once per application and add it to the workers' path."""
    app = spark.sparkContext.applicationId
    if app in _SHIPPED:
        return None
    package_dir = os.path.dirname(os.path.abspath(__file__))
    # The driver serves the file to the executors, so its own disk will do.
    archive = os.path.join(tempfile.mkdtemp(prefix="snapkeep-"), "snapkeep.zip")
    with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as zf:
        for root, _, files in os.walk(package_dir):
            for name in files:
                if name.endswith(".py"):
                    path = os.path.join(root, name)
                    zf.write(path, os.path.relpath(path, os.path.dirname(package_dir)))
    spark.sparkContext.addPyFile(archive)
    _SHIPPED.add(app)
    return archive
