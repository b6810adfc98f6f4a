"""Writers. Each table state goes to a fresh folder and is read back from it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def write_parquet(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` to ``path``, which must not exist yet, and return the written table.

    Reading the files back cuts the lineage: later stages restart from durable
    files, not from a recomputation, if an executor is lost.
    """
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def write_csv(df: DataFrame, path: str) -> None:
    """Header CSV, one file (the inputs written this way are a few rows)."""
    df.coalesce(1).write.option("header", True).csv(path)


def versions(spark: SparkSession, table: str) -> tuple[int, int]:
    """Numbers of a table's newest complete version and of the newest one begun; 0 for none."""
    context = spark.sparkContext

    def newest(pattern: str, parents: int) -> int:
        place = context._jvm.org.apache.hadoop.fs.Path(f"{table}/{pattern}")
        found = place.getFileSystem(context._jsc.hadoopConfiguration()).globStatus(place) or []
        return max((int(str(f.getPath()).split("/")[-1 - parents][1:]) for f in found), default=0)

    return newest("v[0-9]*/_SUCCESS", 1), newest("v[0-9]*", 0)
