"""Session helpers: a local session for tools and tests, and the shared work folder."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def local_session(cores: int = 8, shuffle_partitions: int = 8, app: str = "cinemetrics") -> SparkSession:
    """A local session with adaptive execution and UTC time, and no web UI."""
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.driver.memory", "8g")
        .getOrCreate()
    )


def work_dir(spark: SparkSession) -> str:
    """The shared folder for materialized intermediates and checkpoints.

    It is the session's checkpoint folder, or else ``spark.checkpoint.dir``.  Without either it lies in the
    warehouse, which executors share too; a machine-local temporary folder is never used.
    """
    sc = spark.sparkContext
    if not sc.getCheckpointDir():
        default = f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/cinemetrics-work"
        sc.setCheckpointDir(sc.getConf().get("spark.checkpoint.dir", default))
    return sc.getCheckpointDir()


def fresh_path(spark: SparkSession, kind: str) -> str:
    """A new, unused path under the work folder."""
    return f"{work_dir(spark).rstrip('/')}/{kind}-{uuid.uuid4().hex}"


def materialize(df: DataFrame, kind: str = "stage") -> DataFrame:
    """Write ``df`` once as Parquet under the work folder and read it back.

    Cuts lineage so that a later plan reuses exactly these rows (even when
    they came from a non-deterministic order) and a lost executor does not
    force recomputation from the raw input.
    """
    spark = df.sparkSession
    path = fresh_path(spark, kind)
    df.write.parquet(path)
    return spark.read.parquet(path)
