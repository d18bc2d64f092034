"""Session helpers: a local session for development and shared work folders.

Jobs that write tables (the clean corpus, the profile, models, queues, stream
sinks and checkpoints) put them under one shared root.  The root is the
folder the cluster names in ``spark.checkpoint.dir``; when a session has none
(a laptop or a test run) a folder under the SQL warehouse is used and set as
the checkpoint folder, so lineage cuts and outputs land in the same place.
"""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import SparkSession

_PACKAGE_DIR = "reviewlens"


def local_session(cores: int = 8, app: str = "reviewlens", conf: dict[str, str] | None = None) -> SparkSession:
    """A local session with the settings the jobs assume (UTC, AQE, no UI); ``conf`` adds or overrides settings."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.shuffle.partitions", str(cores))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.driver.memory", "8g")
    )
    for key, value in (conf or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def shared_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and job outputs.

    Uses the folder named by ``spark.checkpoint.dir`` (stable across
    sessions, unlike the per-context sub-folder Spark creates inside it).
    Only when the setting is absent does this pick ``<warehouse>/_checkpoints``
    and register it.
    """
    sc = spark.sparkContext
    root = sc.getConf().get("spark.checkpoint.dir", None) or spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = sc.getCheckpointDir() if hasattr(sc, "getCheckpointDir") else None
    if not root:
        warehouse = spark.conf.get("spark.sql.warehouse.dir")
        root = warehouse.rstrip("/") + "/_checkpoints"
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def source_tag(path: str) -> str:
    """A short stable tag for an input folder, so outputs of different inputs never mix."""
    norm = os.path.abspath(path) if "://" not in path else path
    name = os.path.basename(norm.rstrip("/")) or "data"
    digest = hashlib.sha1(norm.encode("utf-8")).hexdigest()[:10]
    return f"{name}-{digest}"


def work_path(spark: SparkSession, data_dir: str, *parts: str) -> str:
    """Path of a job output derived from the tables in ``data_dir``.

    Outputs are kept per library version, so state written by one release
    (stream checkpoints, sinks, models) is never read as another's.
    """
    from . import __version__

    return "/".join([shared_root(spark), _PACKAGE_DIR, __version__, source_tag(data_dir), *parts])


def ensure_utc(spark: SparkSession) -> None:
    """Jobs read and write naive UTC times; make the session render them in UTC."""
    if spark.conf.get("spark.sql.session.timeZone", "UTC") not in ("UTC", "Etc/UTC", "Z", "+00:00"):
        spark.conf.set("spark.sql.session.timeZone", "UTC")
