"""The dataset manifest against a tree built by hand."""

import hashlib

import pytest
from pyspark.sql import functions as F

from turnstile.llm import manifest

COLUMNS = ["id", "text", "total"]


def digest(*texts):
    return hashlib.sha256("".join(texts).encode()).hexdigest()


def tree(nodes):
    """The top digest and every leaf's proof."""
    proofs, level = [[] for _ in nodes], [(h, [k]) for k, h in enumerate(nodes)]
    while len(level) > 1:
        joined = []
        for a in range(0, len(level), 2):
            run = level[a : a + 2]
            for k, (_, leaves) in enumerate(run):
                for leaf in leaves:
                    proofs[leaf].append(("".join(h for h, _ in run[:k]), "".join(h for h, _ in run[k + 1 :])))
            joined.append((digest(*[h for h, _ in run]), [x for _, leaves in run for x in leaves]))
        level = joined
    return level[0][0], proofs


def by_hand(rows):
    def leaf(row):
        return digest(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in row[:3]])

    parts = sorted({r[3] for r in rows}, key=lambda p: (p is not None, p or ""))
    groups = {p: sorted((r for r in rows if r[3] == p), key=lambda r: (r[0] is not None, r[0] or 0, leaf(r))) for p in parts}
    tops = {p: tree([leaf(r) for r in g]) for p, g in groups.items()}
    root, last = tree([tops[p][0] for p in parts])
    return sorted(
        (str(r[0]), leaf(r), tops[p][0], root, tuple(proof + higher)) for p, higher in zip(parts, last) for r, proof in zip(groups[p], tops[p][1])
    )


@pytest.mark.parametrize("size", [1, 2, 7, 2500])
def test_proofs_match_a_tree_built_by_hand(spark, size):
    """2,500 rows need several blocks; one part has a single row, ids repeat and are null."""
    rows = [(k if k % 11 else None, f"é{k}" if k % 5 else None, k % 3, "x" if k % 2 else None) for k in range(size)] + [(3, "", 0, "alone"), (3, "a", 0, "x"), (3, "a", 0, "x")]
    df = spark.createDataFrame(rows, "id long, text string, total int, part string")
    got = manifest.manifest(df, COLUMNS, "id", "part", keep=["total"])
    found = sorted((str(r.id), r.leaf, r.subroot, r.root, tuple(map(tuple, r.proof))) for r in got.collect())
    assert found == by_hand(rows)
    changed = got.withColumn("other", manifest.row_digest(F.lit("changed")))
    assert got.where(manifest.folded(F.col("leaf"), F.col("proof")) != F.col("root")).count() == 0
    assert changed.where(manifest.folded(F.col("other"), F.col("proof")) == F.col("root")).count() == 0


def test_an_empty_table_has_no_root(spark):
    df = spark.createDataFrame([], "id long, text string, total int, part string")
    assert manifest.manifest(df, COLUMNS, "id", "part").count() == 0
