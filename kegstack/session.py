"""Where jobs keep the files they write.

Jobs write under the folder the session names in ``spark.checkpoint.dir``. Without that
setting they use a folder inside the session's warehouse, which all executors share as well.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def work_root(spark: SparkSession) -> str:
    """The shared work folder of this session, also set as its checkpoint folder."""
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        spark.sparkContext.setCheckpointDir(f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/_work")
        root = spark.sparkContext.getCheckpointDir()
    return root.rstrip("/")


def fresh_dir(spark: SparkSession, label: str) -> str:
    """A new, unused folder under the work root for one run of a job."""
    return f"{work_root(spark)}/{label}-{uuid.uuid4().hex[:12]}"


def fresh_namespace(label: str = "kegstack") -> str:
    """A new database name, so reruns of a job never see each other's tables."""
    return f"{label}_{uuid.uuid4().hex[:12]}"


_SHIPPED: set[tuple[str, str]] = set()


def ship_package(spark: SparkSession, module_name: str) -> None:
    """Make a top-level package importable on Python workers (zipped once per session)."""
    import importlib
    import os
    import zipfile

    key = (spark.sparkContext.applicationId, module_name)
    if key in _SHIPPED:
        return
    pkg = importlib.import_module(module_name)
    pkg_dir = os.path.dirname(os.path.abspath(pkg.__file__))
    base = os.path.dirname(pkg_dir)
    target = f"{tempfile.mkdtemp(prefix='kegstack-ship-')}/{module_name}.zip"
    with zipfile.ZipFile(target, "w", zipfile.ZIP_DEFLATED) as zf:
        for folder, _, files in os.walk(pkg_dir):
            for f in files:
                if f.endswith((".py", ".sql")):
                    full = os.path.join(folder, f)
                    zf.write(full, os.path.relpath(full, base))
    spark.sparkContext.addPyFile(target)
    _SHIPPED.add(key)
