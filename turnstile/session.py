"""Session settings and storage locations shared by the jobs."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

WAREHOUSE_CONF = "spark.turnstile.warehouse.dir"
SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def pin_utc(spark: SparkSession) -> None:
    """Pin the session zone to UTC so TIMESTAMP values render as UTC instants."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def scratch_root(spark: SparkSession) -> str:
    """The folder for intermediate tables: the cluster's ``spark.checkpoint.dir``.

    Only a single-machine session may go without that setting; it then gets one
    temporary folder, which stays the session's checkpoint folder.
    """
    context = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if not folder:
        if not context.master.startswith("local") or context.master.startswith("local-cluster"):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        context.setCheckpointDir(tempfile.mkdtemp(prefix="turnstile-"))
        folder = context.getCheckpointDir()
    return folder.rstrip("/")


def storage_root(spark: SparkSession) -> str:
    """Shared folder for lasting tables: ``spark.turnstile.warehouse.dir``, else the scratch folder."""
    return (spark.conf.get(WAREHOUSE_CONF, None) or scratch_root(spark)).rstrip("/")


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder is there; an unreachable store raises."""
    context = spark.sparkContext
    place = context._jvm.org.apache.hadoop.fs.Path(path)
    return place.getFileSystem(context._jsc.hadoopConfiguration()).exists(place)


def new_run_dir(spark: SparkSession, label: str) -> str:
    """A fresh folder for one run, so no write ever replaces a path being read."""
    return f"{storage_root(spark)}/turnstile/{label}-{uuid.uuid4().hex[:12]}"


def new_scratch_dir(spark: SparkSession, label: str) -> str:
    """A fresh folder for one run's intermediate files."""
    return f"{scratch_root(spark)}/turnstile/{label}-{uuid.uuid4().hex[:12]}"


def settle(df: DataFrame, label: str = "step") -> DataFrame:
    """Run ``df`` once, keep its rows as a table in the scratch folder and read them from there.

    Later steps then neither repeat the work nor depend on shuffle files of
    executors that may be lost, and those shuffle files are freed at once.
    """
    spark = df.sparkSession
    path = new_scratch_dir(spark, label)
    before = spark.conf.get(SHUFFLE_CLEANUP_CONF, "false")
    spark.conf.set(SHUFFLE_CLEANUP_CONF, "true")
    try:
        df.write.parquet(path)
    finally:
        spark.conf.set(SHUFFLE_CLEANUP_CONF, before)
    table = spark.read.schema(df.schema).parquet(path)
    table._settled_at = path
    return table


def release(*tables: DataFrame) -> None:
    """Remove the files of tables from :func:`settle` that no later step reads any more."""
    for table in tables:
        context = table.sparkSession.sparkContext
        place = context._jvm.org.apache.hadoop.fs.Path(table._settled_at)
        place.getFileSystem(context._jsc.hadoopConfiguration()).delete(place, True)
