"""Session construction and shared storage locations."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import SparkSession

# Settings every job here is written for: adaptive execution re-plans joins
# and partition counts from runtime sizes, and all timestamps are UTC.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
}


def make_session(master: str | None = None, app_name: str = "areastats", conf: dict | None = None) -> SparkSession:
    """Build (or reuse) a session with the library's recommended settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def _conf(spark: SparkSession, key: str) -> str | None:
    try:
        value = spark.conf.get(key, None)
    except Exception:
        value = None
    return value or None


def shared_root(spark: SparkSession) -> str:
    """Folder for tables and stream state shared by all executors.

    This is the cluster's ``spark.checkpoint.dir``. When the session leaves it
    unset (a local session), a folder under the SQL warehouse is named and set
    as the checkpoint directory, so ``checkpoint()`` works as well.
    """
    root = _conf(spark, "spark.checkpoint.dir")
    if root is None:
        try:
            root = spark.sparkContext.getCheckpointDir()
        except Exception:
            root = None
    if root is None:
        warehouse = _conf(spark, "spark.sql.warehouse.dir") or os.path.abspath("spark-warehouse")
        root = warehouse.rstrip("/") + "/_areastats"
        spark.conf.set("spark.checkpoint.dir", root)
        try:
            spark.sparkContext.setCheckpointDir(root)
        except Exception:
            pass
    return root.rstrip("/")


def run_folder(spark: SparkSession, kind: str) -> str:
    """A fresh folder under the shared root for one run of one job."""
    return f"{shared_root(spark)}/{kind}/{uuid.uuid4().hex}"


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make ``areastats`` importable by Python workers (once per application).

    Jobs that run Python on executors (fetching, workbook decoding) refer to
    functions of this package. The package is zipped in memory, stored once
    under the shared folder by content hash, and handed to ``addPyFile``,
    which distributes it to every executor.
    """
    import hashlib
    import io
    import zipfile

    app = spark.sparkContext.applicationId
    if app in _SHIPPED:
        return
    package_dir = os.path.dirname(os.path.abspath(__file__))
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as zf:
        for base, _, files in sorted(os.walk(package_dir)):
            for name in sorted(files):
                if name.endswith(".py"):
                    full = os.path.join(base, name)
                    info = zipfile.ZipInfo(os.path.relpath(full, os.path.dirname(package_dir)))
                    with open(full, "rb") as f:
                        zf.writestr(info, f.read())
    data = buffer.getvalue()
    target = f"{shared_root(spark)}/_pyfiles/areastats-{hashlib.sha256(data).hexdigest()[:16]}.zip"
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(target)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(path):
        tmp = jvm.org.apache.hadoop.fs.Path(f"{target}.{uuid.uuid4().hex}.tmp")
        out = fs.create(tmp, False)
        out.write(bytearray(data))
        out.close()
        if not fs.rename(tmp, path) and not fs.exists(path):
            raise OSError(f"could not store {target}")
    spark.sparkContext.addPyFile(target)
    _SHIPPED.add(app)
