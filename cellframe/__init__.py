"""cellframe: geospatial analytics on the H3 grid with PySpark DataFrames."""

from __future__ import annotations

import os
import tempfile
import zipfile

_SHIPPED = set()


def ship_to_executors(spark) -> None:
    """Make this package importable in the Python workers of a session.

    Zips the package once per Spark context and hands it to ``addPyFile``,
    which copies it to every executor.
    """
    sc = spark.sparkContext
    key = sc.applicationId
    if key in _SHIPPED:
        return
    root = os.path.dirname(os.path.abspath(__file__))
    folder = tempfile.mkdtemp(prefix="cellframe-")
    path = os.path.join(folder, "cellframe.zip")
    with zipfile.ZipFile(path, "w", zipfile.ZIP_DEFLATED) as z:
        for base, _, files in os.walk(root):
            for f in files:
                if f.endswith(".py") or f.endswith(".sql"):
                    full = os.path.join(base, f)
                    z.write(full, os.path.relpath(full, os.path.dirname(root)))
    sc.addPyFile(path)
    _SHIPPED.add(key)
