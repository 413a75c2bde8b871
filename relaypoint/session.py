"""Session helpers: shared working folders and the settings the engine relies on."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Last member wins when a JSON object repeats a name, as most JSON readers do.
JSON_SETTINGS = {"spark.sql.variant.allowDuplicateKeys": "true"}


def apply_json_settings(spark: SparkSession) -> None:
    """Session settings that the JSON functions assume."""
    for key, value in JSON_SETTINGS.items():
        spark.conf.set(key, value)


def shared_dir(spark: SparkSession) -> str:
    """Folder shared by all executors, taken from ``spark.checkpoint.dir``.

    On a local master with no setting, a private temporary folder is made and
    registered as the checkpoint folder, so tests need no set-up.  On a cluster
    the setting is required: a machine-local folder would not be visible to
    other executors.
    """
    conf = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not conf:
        try:
            conf = spark.conf.get("spark.checkpoint.dir")
        except Exception:
            conf = None
    if conf:
        return conf.rstrip("/")
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError("spark.checkpoint.dir must name a folder shared by the cluster")
    local = tempfile.mkdtemp(prefix="relaypoint-")
    spark.sparkContext.setCheckpointDir(local)
    return spark.sparkContext.getCheckpointDir().rstrip("/")


def run_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run of a job: new checkpoints, new outputs."""
    return f"{shared_dir(spark)}/relaypoint/{name}-{uuid.uuid4().hex[:12]}"


def staged(df: DataFrame, name: str) -> DataFrame:
    """Rows written to the shared working folder and read back: computed once, and kept when executors are lost."""
    path = run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def unique_name(prefix: str) -> str:
    """A catalog identifier that no earlier run of the job used."""
    return f"{prefix}_{uuid.uuid4().hex[:10]}"


def local_path(path: str) -> str:
    """Strip a ``file:`` scheme so Python can open the path."""
    if path.startswith("file://"):
        return path[len("file://"):]
    if path.startswith("file:"):
        return path[len("file:"):]
    return path


def is_local_path(path: str) -> bool:
    return "://" not in path or path.startswith("file:")


def ensure_local_dir(path: str) -> None:
    if is_local_path(path):
        os.makedirs(local_path(path), exist_ok=True)
