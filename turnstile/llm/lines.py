"""Removal of repeated line runs: three lines in a row that an earlier place in the corpus already has."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from turnstile.session import settle

BLANKS = " \t\r\f"


def _windows(lines: Column, width: int) -> Column:
    """Every run of ``width`` successive non-blank lines, as an array of structs named 0, 1, ..."""
    placed = F.transform(lines, lambda line, i: F.struct(i.alias("at"), F.trim(line, F.lit(BLANKS)).alias("line")))
    filled = F.filter(placed, lambda p: p["line"] != "")
    return F.arrays_zip(*[F.slice(filled, k + 1, F.size(filled)) for k in range(width)])


def dedup_lines(df: DataFrame, id_col: str = "doc_id", text_col: str = "text", width: int = 3) -> DataFrame:
    """Remove lines that stand in a repeated run of ``width`` lines, all but the run's first place.

    Runs overlap: every non-blank line starts one, blank lines are passed over
    and stay. Runs are equal if their lines are, outer blanks aside. The first
    place is the one with the smallest id, then the topmost. The covered lines
    of all later runs are removed together.

    Returns the input's columns with the new text, and ``lines_removed`` (an
    input column of that name is replaced). A null text stays null; texts of
    fewer than ``width`` lines stay as they are; rows equal in id and text count
    as one document, so neither loses lines to the other; a null id comes first.
    """
    rest = [c for c in df.columns if c not in (text_col, "lines_removed")]
    rows = df.select(
        F.struct(*[F.col(f"`{c}`") for c in rest]).alias("rest"),
        F.col(f"`{id_col}`").alias("doc"),
        F.xxhash64(f"`{text_col}`").alias("body"),
        F.split(f"`{text_col}`", "\n", -1).alias("lines"),
    )
    each = [F.col("w")[str(k)] for k in range(width)]
    lines = [e["line"] for e in each]
    windows = settle(
        rows.select("doc", "body", F.explode(_windows(F.col("lines"), width)).alias("w"))
        .where(each[-1].isNotNull())
        .select(
            # Two hashes: one of 64 bits alone would meet by chance in a very large corpus.
            F.xxhash64(*lines).alias("h1"),
            F.xxhash64(F.lit(1), *lines).alias("h2"),
            F.struct("doc", "body", each[0]["at"].alias("at")).alias("place"),
            F.array(*[e["at"] for e in each]).alias("covers"),
        ),
        "line-runs",
    )
    repeated = settle(
        windows.groupBy("h1", "h2").agg(F.min("place").alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1"),
        "repeated-runs",
    )
    covered = (
        windows.join(repeated, ["h1", "h2"])
        .where(F.col("place") != F.col("first"))
        .groupBy(F.col("place.doc").alias("in_doc"), F.col("place.body").alias("in_body"))
        .agg(F.flatten(F.collect_list("covers")).alias("gone"))
    )
    every = F.sequence(F.lit(0), F.size("lines") - 1)
    kept = F.transform(F.array_except(every, F.col("gone")), lambda i: F.get(F.col("lines"), i))
    return (
        rows.join(covered, F.col("doc").eqNullSafe(F.col("in_doc")) & (F.col("body") == F.col("in_body")), "left")
        .withColumn("kept", F.when(F.col("gone").isNull(), F.col("lines")).otherwise(kept))
        .select(
            *[F.col(f"rest.`{c}`").alias(c) for c in rest],
            F.array_join("kept", "\n").alias(text_col),
            F.coalesce(F.size("lines") - F.size("kept"), F.lit(0)).alias("lines_removed"),
        )
        .select(*[F.col(f"`{c}`") for c in dict.fromkeys([*df.columns, "lines_removed"])])
    )
