"""Spark session and shared-folder helpers."""

from __future__ import annotations

import hashlib
import os
import tempfile
import threading
import uuid
from collections.abc import Callable
from typing import Any

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def build_session(app: str = "paysift", master: str | None = None,
                  shuffle_partitions: int | None = None) -> SparkSession:
    """A session with the settings the jobs expect (UTC, AQE, no UI)."""
    builder = SparkSession.builder.appName(app)
    if master:
        builder = builder.master(master)
    builder = (builder
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.sql.adaptive.skewJoin.enabled", "true")
               .config("spark.ui.enabled", "false"))
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder named by spark.checkpoint.dir.

    On a local master with no folder configured, a fresh one is made and
    registered; a cluster must name a shared folder itself.
    """
    sc = spark.sparkContext
    path = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if path:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(path)
        return sc.getCheckpointDir() or path
    if not sc.master.startswith("local"):
        raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
    path = tempfile.mkdtemp(prefix="paysift-ckpt-")
    sc.setCheckpointDir(path)
    spark.conf.set("spark.checkpoint.dir", path)
    return sc.getCheckpointDir() or path


def output_dir(spark: SparkSession, data_dir: str, *parts: str) -> str:
    """A folder for job outputs derived from data_dir, under the shared folder.

    The checkpoint folder Spark reports carries a per-application suffix, so
    outputs go beside it, keyed by the input folder, and survive restarts.
    """
    base = spark.conf.get("spark.checkpoint.dir", None) or checkpoint_dir(spark)
    base = base.rstrip("/")
    key = hashlib.sha1(data_dir.rstrip("/").encode()).hexdigest()[:12]
    name = os.path.basename(data_dir.rstrip("/")) or "data"
    return "/".join([base, "paysift-out", f"{name}-{key}", *parts])


def read_if_there(spark: SparkSession, path: str, schema) -> DataFrame | None:
    """The Parquet files in path, or None if the path does not exist.  Any other
    failure to read is raised."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def run_output_dir(spark: SparkSession, data_dir: str, *parts: str) -> str:
    """A new folder for the outputs of one run; those of earlier runs stay."""
    return output_dir(spark, data_dir, *parts, f"run-{uuid.uuid4().hex}")


def written(df: DataFrame, purpose: str) -> DataFrame:
    """df stored in a new folder under the shared one and read back, without its
    lineage and what the optimizer inferred from it."""
    path = f"{checkpoint_dir(df.sparkSession).rstrip('/')}/{purpose}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def saved_once(spark: SparkSession, base: str, load: Callable[[str], Any], make: Callable[[str], Any]) -> Any:
    """load(folder) of what an earlier run saved under base, or else make(folder),
    which saves it.  A record naming the folder follows the save, so that a
    half-written folder is never loaded."""
    done = read_if_there(spark, f"{base}/ready", "folder string")
    folders = [] if done is None else sorted(r[0] for r in done.collect())
    if folders:
        return load(f"{base}/{folders[0]}")
    folder = uuid.uuid4().hex
    made = make(f"{base}/{folder}")
    spark.createDataFrame([(folder,)], "folder string").coalesce(1).write.mode("append").parquet(f"{base}/ready")
    return made


def data_version(spark: SparkSession, data_dir: str, table: str) -> str:
    """A short name for the present files of a table: their paths, sizes and times.
    What was derived from other files has another name."""
    files = (spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(table_path(data_dir, table))
             .select(F.xxhash64("path", "length", "modificationTime").cast("decimal(20,0)").alias("h")))
    n, total = files.agg(F.count("*"), F.sum("h")).first()
    return hashlib.sha1(f"{n} {total}".encode()).hexdigest()[:12]


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


_SHIPPED: set = set()
_SHIP_LOCK = threading.Lock()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in Python workers (once per context).

    Zips the installed package into a fresh temporary folder and adds it
    with addPyFile, which Spark distributes to every executor.
    """
    sc = spark.sparkContext
    key = id(sc._jsc)
    with _SHIP_LOCK:
        if key not in _SHIPPED:
            _ship(sc)
            _SHIPPED.add(key)


def _ship(sc) -> None:
    import zipfile

    pkg_dir = os.path.dirname(os.path.abspath(__file__))
    root = os.path.dirname(pkg_dir)
    out = os.path.join(tempfile.mkdtemp(prefix="paysift-pkg-"), "paysift.zip")
    with zipfile.ZipFile(out, "w", zipfile.ZIP_DEFLATED) as zf:
        for folder, _dirs, files in os.walk(pkg_dir):
            if "__pycache__" in folder:
                continue
            for f in files:
                if f.endswith(".py"):
                    full = os.path.join(folder, f)
                    zf.write(full, os.path.relpath(full, root))
    sc.addPyFile(out)
