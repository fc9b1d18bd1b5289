"""Session helpers: building a session, the shared checkpoint folder and lineage cuts.

Reliable checkpoints and job outputs go under the shared folder the cluster names in
``spark.checkpoint.dir``. Only a session whose master is local, so that all tasks run in
one process, gets a temporary folder when that setting is missing.
"""

from __future__ import annotations

import os
import re
import tempfile
import uuid
import zipfile
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"
OUTPUT_CONF = "cinerank.output.dir"

# Settings every job relies on: ANSI-safe arithmetic is written into the plans, these
# only make the physical plan adapt to the data it meets at run time.
ADAPTIVE_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8,
                  app_name: str = "cinerank") -> SparkSession:
    """A session for local runs. On a cluster, use the session the platform provides."""
    builder = (SparkSession.builder.master(master).appName(app_name)
               .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
               .config("spark.ui.enabled", "false")
               .config("spark.ui.showConsoleProgress", "false")
               .config("spark.driver.memory", "8g"))
    for key, value in ADAPTIVE_SETTINGS.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    ensure_checkpoint_dir(spark)
    ship_package(spark)
    return spark


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in executor Python workers.

    Pandas-backed stateful operators run library functions on executors. Where the
    package is not installed there, it is zipped once per session and added with
    ``addPyFile``, exactly like ``--py-files``.
    """
    sc = spark.sparkContext
    if getattr(sc, "_cinerank_shipped", False):
        return
    root = Path(__file__).resolve().parent
    fd, path = tempfile.mkstemp(prefix="cinerank-", suffix=".zip")
    os.close(fd)
    with zipfile.ZipFile(path, "w") as zf:
        for f in sorted(root.rglob("*")):
            if f.suffix in (".py", ".sql") and "__pycache__" not in f.parts:
                zf.write(f, f.relative_to(root.parent))
    sc.addPyFile(path)
    sc._cinerank_shipped = True


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the shared checkpoint folder, registering it with the SparkContext.

    The folder comes from ``spark.checkpoint.dir``. Where that is missing, a session with
    a local master gets a temporary folder; on a cluster it is an error.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    root = spark.conf.get(CHECKPOINT_CONF, None) or sc.getConf().get(CHECKPOINT_CONF, None)
    if not root:
        if not re.fullmatch(r"local(\[.*\])?", sc.master):
            raise RuntimeError(
                f"{CHECKPOINT_CONF} is not set; point it at a folder every executor can reach")
        root = tempfile.mkdtemp(prefix="cinerank-ckpt-")
        spark.conf.set(CHECKPOINT_CONF, root)
    sc.setCheckpointDir(root)
    return sc.getCheckpointDir()


def shared_root(spark: SparkSession) -> str:
    """Root folder for job outputs: ``cinerank.output.dir`` or the checkpoint folder."""
    out = spark.conf.get(OUTPUT_CONF, None)
    if out:
        return out.rstrip("/")
    ensure_checkpoint_dir(spark)
    root = spark.conf.get(CHECKPOINT_CONF, None) or spark.sparkContext.getConf().get(
        CHECKPOINT_CONF, None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    return root.rstrip("/") + "/cinerank-output"


def fresh_output_dir(spark: SparkSession, name: str) -> str:
    """A new, never reused output folder for one run of a job."""
    return f"{shared_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def freeze(df: DataFrame) -> DataFrame:
    """Materialise ``df`` as Parquet in the shared checkpoint folder and cut its lineage.

    Used where a result feeds several actions or an iterative fit, so a lost executor
    reads the files again instead of recomputing from the raw tables. Columns take a small
    part of the space of the serialised rows that an RDD checkpoint keeps.
    """
    spark = df.sparkSession
    path = f"{ensure_checkpoint_dir(spark)}/frozen-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
