"""Session settings the operators rely on, and the shared stage folder."""

from __future__ import annotations

import threading

from pyspark.sql import SparkSession

# Settings every job expects: ANSI arithmetic, zone-less UTC clock, adaptive
# execution (coalescing and skew-join splitting at run time).
REQUIRED_CONF = {
    "spark.sql.ansi.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8,
                  app_name: str = "timelines", extra: dict | None = None) -> SparkSession:
    """A session with the settings above; for local runs and tests."""
    builder = (SparkSession.builder.master(master).appName(app_name)
               .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
               .config("spark.ui.enabled", "false")
               .config("spark.driver.memory", "8g"))
    for key, value in {**REQUIRED_CONF, **(extra or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def apply_required_conf(spark: SparkSession) -> None:
    """Pin the runtime settings the operators assume on an existing session."""
    for key, value in REQUIRED_CONF.items():
        try:
            spark.conf.set(key, value)
        except Exception:
            pass


def stage_root(spark: SparkSession) -> str | None:
    """The shared folder for written stages: the cluster's checkpoint folder.

    Returns None when the session names none; jobs then run fully lazily and
    keep no stage between runs.
    """
    root = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    return root or None


_SHIPPED: set[str] = set()
_SHIPPING = threading.Lock()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in Python workers (once per application).

    Functions run in Arrow batches are pickled by reference to their module,
    so workers need the package; it is zipped once and added with
    ``addPyFile``, which copies it to every executor. Jobs may call this from several
    threads; Spark refuses a second archive of the same name.
    """
    with _SHIPPING:
        _ship(spark.sparkContext)


def _ship(sc) -> None:
    import os
    import tempfile
    import zipfile

    app = sc.applicationId
    if app in _SHIPPED:
        return
    pkg_dir = os.path.dirname(os.path.abspath(__file__))
    out_dir = tempfile.mkdtemp(prefix="timelines-pkg-")
    archive = os.path.join(out_dir, "timelines.zip")
    with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as zf:
        for root, _, files in os.walk(pkg_dir):
            for name in files:
                if name.endswith((".py", ".sql")):
                    full = os.path.join(root, name)
                    zf.write(full, os.path.join("timelines",
                                                os.path.relpath(full, pkg_dir)))
    sc.addPyFile(archive)
    _SHIPPED.add(app)
