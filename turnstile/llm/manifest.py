"""A manifest of a dataset: one digest for the whole table, and for every row a proof that it belongs to it."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from turnstile.session import settle

FANOUT = 2
#: Levels of the tree that one block holds: 1,024 leaves at a fanout of 2.
LEVELS = 10
BLOCK = FANOUT**LEVELS


def row_digest(*columns: Column | str) -> Column:
    """SHA-256 (lowercase hex) of a row's values, each written as its length in bytes, a colon and its text; null as ``-``."""
    texts = [(F.col(c) if isinstance(c, str) else c).cast("string") for c in columns]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def folded(digest: Column, proof: Column) -> Column:
    """The root that follows from a row's digest and its proof: equal to the manifest's root if the row is unchanged."""
    return F.aggregate(proof, digest, lambda own, s: F.sha2(F.concat(s["before"], own, s["after"]), 256))


def proof_digest(proof: Column) -> Column:
    """SHA-256 over all digests of a proof, from the leaf's siblings up, left to right."""
    return F.sha2(F.array_join(F.transform(proof, lambda s: F.concat(s["before"], s["after"])), ""), 256)


def _ranked(nodes: DataFrame, order: Sequence[str]) -> DataFrame:
    """``nodes`` with their ``rank`` in their ``part`` of the dataset, and the part's ``total``.

    Rows are sorted in ranges, so a part with most of the rows lies in many
    tasks; only the number of rows of each part and range comes together.
    """
    rows = nodes.repartitionByRange("part", *order).sortWithinPartitions("part", *order)
    rows = settle(rows.withColumn("at", F.monotonically_increasing_id()), "sorted-leaves")
    task = F.shiftright("at", 33).alias("task")
    counts = rows.groupBy("part", task).agg(F.min("at").alias("first"), F.count(F.lit(1)).alias("n"))
    whole = Window.partitionBy("part")
    earlier = whole.orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select(
        F.col("part").alias("p"), F.col("task").alias("t"), (F.coalesce(F.sum("n").over(earlier), F.lit(0)) - F.col("first")).alias("shift"), F.sum("n").over(whole).alias("total")
    )
    found = rows.join(starts, F.col("part").eqNullSafe(F.col("p")) & (task == F.col("t")))
    return found.withColumn("rank", F.col("at") + F.col("shift")).select("part", "rank", "total", "digest", "item")


def _rolled_up(nodes: DataFrame) -> DataFrame:
    """One row for each block of ranked nodes: its digest, and its whole subtree in nested structs.

    A rank's digits are columns. Grouping by all but the last one joins
    siblings; so digit after digit goes, until the block's number alone is left.
    The rows are dealt by block once, which serves every grouping.
    """
    digits = [f"d{k}" for k in range(LEVELS)]
    rows = nodes.select(
        "part", "total", F.floor(F.col("rank") / BLOCK).alias("block"), "digest", F.col("item").alias("below"),
        *[F.pmod(F.floor(F.col("rank") / FANOUT**k), F.lit(FANOUT)).cast("tinyint").alias(d) for k, d in enumerate(digits)],
    ).repartition("part", "block")
    for k, digit in enumerate(digits):
        siblings = F.array_sort(F.collect_list(F.struct(F.col(digit).alias("digit"), "digest", "below")))
        rows = rows.groupBy("part", "total", "block", *digits[k + 1 :]).agg(siblings.alias("below"))
        joined = F.sha2(F.array_join(F.transform("below", lambda n: n["digest"]), ""), 256)
        # A level of a single node is the top already.
        rows = rows.withColumn("digest", F.when(F.col("total") > FANOUT**k, joined).otherwise(F.col("below")[0]["digest"]))
    return rows


def _with_siblings(nodes: Column) -> Column:
    """Each of ``nodes`` with the digests that stand before and after it among them."""

    def side(those) -> Column:
        return F.array_join(F.transform(F.filter(nodes, those), lambda n: n["digest"]), "")

    def placed(node: Column) -> Column:
        step = F.struct(side(lambda n: n["digit"] < node["digit"]).alias("before"), side(lambda n: n["digit"] > node["digit"]).alias("after"))
        return F.struct(node["digest"].alias("digest"), node["below"].alias("below"), step.alias("step"))

    return F.transform(nodes, placed)


def _blocks(nodes: DataFrame) -> DataFrame:
    """Blocks of ranked nodes with the digest of their part (``top``) and the proof from the block up to it (``higher``).

    The digests of the blocks of a large part are nodes of a tree themselves.
    """
    blocks = settle(_rolled_up(nodes), "blocks")
    if not blocks.where(F.col("total") > BLOCK).limit(1).count():
        none = F.array().cast("array<struct<before: string, after: string>>")
        return blocks.withColumn("top", F.col("digest")).withColumn("higher", none)
    number = F.col("block")
    upper = _proven(_blocks(blocks.select("part", number.alias("rank"), F.ceil(F.col("total") / BLOCK).alias("total"), "digest", number.alias("item"))))
    upper = upper.select(F.col("part").alias("p"), F.col("item").alias("b"), "top", F.col("proof").alias("higher"))
    return blocks.join(upper, F.col("part").eqNullSafe(F.col("p")) & (number == F.col("b"))).drop("p", "b")


def _proven(blocks: DataFrame, *more: str) -> DataFrame:
    """(part, top, item, digest, proof and ``more``) of every node in ``blocks``."""
    same = ["part", "total", "top", *more]
    rows = blocks.select(*same, "below", F.col("higher").alias("proof"))
    for level in reversed(range(LEVELS)):
        rows = rows.select(*same, "proof", F.explode(_with_siblings(F.col("below"))).alias("node"))
        longer = F.when(F.col("total") > FANOUT**level, F.concat(F.array("node.step"), "proof")).otherwise(F.col("proof"))
        rows = rows.select(*same, longer.alias("proof"), "node.below", "node.digest")
    return rows.select("part", "top", *more, F.col("below").alias("item"), "digest", "proof")


def manifest(df: DataFrame, columns: Sequence[str], id_col: str, part_col: str, keep: Sequence[str] = ()) -> DataFrame:
    """A Merkle tree over the rows of ``df``: every row's digest and its proof, its part's digest and the root.

    A row's digest covers ``columns``. The rows of each part (equal ``part_col``)
    are leaves in the order of ``id_col``; two neighbours at a time are joined
    to one digest until one is left, the part's. The parts, ordered by value, are
    joined to the root likewise. Null comes first in both orders. Rows equal in
    id are ordered by digest, so the root depends on the rows alone. An empty
    table has no rows and no root.

    Returns (id, ``keep``, leaf, subroot, root, proof). The proof lists, from the
    leaf up, the digests that stand before and after the path in each joining;
    see :func:`folded`.

    Leaves are held in blocks of 1,024 with their subtree in one row, from which
    the proofs are read; only blocks are ever joined with what lies above them.
    """
    item = F.struct(*[F.col(f"`{c}`").alias(f"c{k}") for k, c in enumerate([id_col, *keep])])
    leaves = df.select(F.col(f"`{part_col}`").alias("part"), item.alias("item"), row_digest(*[F.col(f"`{c}`") for c in columns]).alias("digest"))
    blocks = _blocks(_ranked(leaves, ["item.c0", "digest"]))
    parts = blocks.where("block = 0").select(F.lit(0).alias("part"), F.col("top").alias("digest"), F.struct(F.col("part").alias("c0")).alias("item"))
    roots = _proven(_blocks(_ranked(parts, ["item.c0"])))
    roots = roots.select(F.col("item.c0").alias("p"), F.col("top").alias("root"), F.col("proof").alias("last"))
    whole = blocks.join(roots, F.col("part").eqNullSafe(F.col("p"))).withColumn("higher", F.concat("higher", "last"))
    return _proven(whole, "root").select(
        *[F.col(f"item.c{k}").alias(c) for k, c in enumerate([id_col, *keep])], F.col("digest").alias("leaf"), F.col("top").alias("subroot"), "root", "proof"
    )
