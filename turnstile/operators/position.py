"""Global row positions without pulling every row into one task.

``row_number`` over a whole table runs in a single partition. Here rows are
counted per bucket, the (small, bounded) bucket table gets running offsets,
and positions are numbered within each bucket in parallel.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

ID_BUCKETS = 256


def bucket_offsets(df: DataFrame, bucket: str) -> DataFrame:
    """bucket, n and the number of rows in all earlier buckets (``offset``)."""
    counts = df.groupBy(bucket).agg(F.count(F.lit(1)).alias("n"))
    w = Window.orderBy(bucket).rowsBetween(Window.unboundedPreceding, -1)
    return counts.withColumn("offset", F.coalesce(F.sum("n").over(w), F.lit(0)).cast("bigint"))


def global_position(
    df: DataFrame, bucket: str, order: Sequence[str], name: str = "position", broadcast_offsets: bool = True
) -> DataFrame:
    """Add a 0-based position in (bucket, *order) order.

    The bucket table has one row per distinct bucket value; it is forced to
    broadcast only when the caller knows the bucket domain is bounded
    (calendar days, a fixed number of hash buckets), otherwise Spark decides
    from its size. The numbering itself is a window partitioned by bucket.
    """
    offsets = bucket_offsets(df, bucket).select(bucket, "offset")
    if broadcast_offsets:
        offsets = F.broadcast(offsets)
    w = Window.partitionBy(bucket).orderBy(*order)
    return (
        df.join(offsets, bucket)
        .withColumn(name, F.col("offset") + F.row_number().over(w) - 1)
        .drop("offset")
    )


def dense_ids(keys: DataFrame, key: str, start: F.Column | int, name: str) -> DataFrame:
    """Distinct consecutive ids ``start + 0, 1, ...`` for the rows of ``keys``.

    Keys are spread over a fixed number of hash buckets, so the broadcast
    offset table never exceeds ``ID_BUCKETS`` rows.
    """
    hashed = keys.withColumn("_bucket", F.pmod(F.xxhash64(key), F.lit(ID_BUCKETS)))
    start_col = start if isinstance(start, F.Column) else F.lit(start)
    return (
        global_position(hashed, "_bucket", [key], "_pos")
        .withColumn(name, (start_col + F.col("_pos")).cast("bigint"))
        .drop("_bucket", "_pos")
    )


def exact_quantile(rows: DataFrame, value: Column, q: float, name: str) -> DataFrame:
    """One row: the linearly interpolated quantile ``q`` of all non-null values; null without any.

    Values are first counted per whole number. Only those of the one or two whole
    numbers that hold the wanted ranks are then ordered, so no task sees the rest.
    """
    whole = F.when(F.isnan("v"), F.lit(2**63 - 1)).otherwise(F.floor("v"))  # NaN comes last, as in Spark's order
    values = rows.select(value.cast("double").alias("v")).where("v is not null").withColumn("whole", whole)
    rank = F.lit(q) * (F.sum("n").over(Window.partitionBy()) - 1)
    held = bucket_offsets(values, "whole").withColumn("rank", rank).where(
        (F.col("offset") <= F.ceil("rank")) & (F.col("offset") + F.col("n") > F.floor("rank"))
    )
    near = values.join(F.broadcast(held.drop("n")), "whole").groupBy("v", "offset", "rank").agg(F.count(F.lit(1)).alias("n"))
    upto = F.col("offset") + F.sum("n").over(Window.partitionBy("offset").orderBy("v"))

    def at(position: Column) -> Column:
        return F.max(F.when((F.col("upto") - F.col("n") <= position) & (position < F.col("upto")), F.col("v")))

    ends = near.withColumn("upto", upto).agg(at(F.floor("rank")).alias("low"), at(F.ceil("rank")).alias("high"), F.max("rank").alias("rank"))
    between = (F.ceil("rank") - F.col("rank")) * F.col("low") + (F.col("rank") - F.floor("rank")) * F.col("high")
    return ends.select(F.when(F.col("low") == F.col("high"), F.col("low")).otherwise(between).alias(name))
