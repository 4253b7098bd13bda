"""Session helpers: a tuned local session and the shared work folder."""

from __future__ import annotations

import pathlib
import shutil
import site
import tempfile

from pyspark.sql import SparkSession


def build_session(master: str | None = None, app_name: str = "spanscore",
                  shuffle_partitions: int | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings these jobs are tuned for.

    Adaptive execution re-plans joins (broadcast when a side proves small at
    run time, skew splitting otherwise) and coalesces small shuffle outputs.
    All time arithmetic in the library is written to be independent of the
    session time zone; UTC is set so that displayed timestamps read as UTC.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = (builder
               .config("spark.ui.enabled", "false")
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
               .config("spark.sql.adaptive.skewJoin.enabled", "true")
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.sql.execution.arrow.pyspark.enabled", "true"))
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """Folder shared by all executors where jobs keep tables and checkpoints.

    This is the cluster's ``spark.checkpoint.dir``.  Only a local session
    without that setting gets a fresh private folder, which is then also
    registered as the checkpoint folder.
    """
    sc = spark.sparkContext
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if configured:
        return configured.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    folder = tempfile.mkdtemp(prefix="spanscore-")
    sc.setCheckpointDir(folder)
    return folder


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in Python workers.

    An installed package is already on every executor.  When it is loaded
    from a source checkout instead, the driver zips it once per application and
    hands it to the executors with ``addPyFile``.
    """
    sc = spark.sparkContext
    if sc.applicationId in _SHIPPED:
        return
    package_dir = pathlib.Path(__file__).resolve().parent
    installed = [pathlib.Path(p).resolve() for p in site.getsitepackages() + [site.getusersitepackages()]]
    if any(parent in installed for parent in package_dir.parents):
        _SHIPPED.add(sc.applicationId)
        return
    archive = shutil.make_archive(f"{tempfile.mkdtemp(prefix='spanscore-')}/{package_dir.name}", "zip",
                                  root_dir=package_dir.parent, base_dir=package_dir.name)
    sc.addPyFile(archive)
    _SHIPPED.add(sc.applicationId)
