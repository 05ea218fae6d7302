"""Spark session defaults and the shared folders jobs write into.

Jobs write their result tables (and saved models) under one output root. The
root is read from the session: ``dayline.output.dir`` if set, else a folder
inside the cluster's shared checkpoint directory (``spark.checkpoint.dir``).
Nothing here falls back to a machine-local temporary folder.
"""

from __future__ import annotations

import hashlib
import re

from pyspark.sql import SparkSession

OUTPUT_CONF = "dayline.output.dir"


def build_session(master: str | None = None, app_name: str = "dayline",
                  shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs assume.

    UTC session time zone (all day arithmetic is on wall-clock dates), adaptive
    execution with partition coalescing and skew-join splitting, Arrow for the
    few pandas steps.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = {
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
        "spark.ui.enabled": "false",
    }
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint directory the cluster names, or an error."""
    path = spark.sparkContext.getCheckpointDir()
    if not path:
        path = spark.conf.get("spark.checkpoint.dir", None)
        if path:
            spark.sparkContext.setCheckpointDir(path)
    if not path:
        raise RuntimeError(
            "no shared checkpoint directory: set spark.checkpoint.dir "
            f"or {OUTPUT_CONF} on the session")
    return path.rstrip("/")


def output_root(spark: SparkSession) -> str:
    """Root folder for result tables and models."""
    path = spark.conf.get(OUTPUT_CONF, None)
    if path:
        return path.rstrip("/")
    return checkpoint_dir(spark) + "/dayline-tables"


def _slug(text: str) -> str:
    """A folder name that reads like ``text`` and that no other text has."""
    return re.sub(r"[^A-Za-z0-9]+", "_", text).strip("_") + "_" + hashlib.sha256(text.encode()).hexdigest()[:10]


def table_path(spark: SparkSession, tables_dir: str, name: str) -> str:
    """Where a job over ``tables_dir`` writes its table ``name``.

    Runs over different input folders write to different places, so two scale
    factors never overwrite each other's results.
    """
    return f"{output_root(spark)}/{_slug(tables_dir)}/{name}"


_SHIPPED: set[int] = set()


def ship_package(spark: SparkSession) -> None:
    """Make ``dayline`` importable on executors' Python workers.

    The pandas steps (ridge solves, walk-forward backtests) run library code
    inside tasks. On a cluster the package is normally installed on the
    executors or passed with ``--py-files``; this does the same from a live
    session by zipping the package once per SparkContext and adding it with
    ``addPyFile`` (Spark serves the file to every executor).
    """
    import os
    import tempfile
    import zipfile

    sc = spark.sparkContext
    if id(sc._jsc) in _SHIPPED:
        return
    root = os.path.dirname(os.path.abspath(__file__))
    folder = tempfile.mkdtemp(prefix="dayline-pkg-")
    archive = os.path.join(folder, "dayline.zip")
    with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as zf:
        for base, _, files in os.walk(root):
            for name in files:
                if name.endswith(".py"):
                    full = os.path.join(base, name)
                    zf.write(full, os.path.relpath(full, os.path.dirname(root)))
    sc.addPyFile(archive)
    _SHIPPED.add(id(sc._jsc))
