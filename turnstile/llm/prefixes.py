"""The tree of common beginnings of conversations, for training on each shared beginning once."""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from turnstile.llm.streams import digests_in_order
from turnstile.session import settle

#: Turns whose conversations are made into one tree at a time.
TURNS = 1 << 18
#: Conversations whose ids are joined before they are hashed.
IDS = 4096
EMPTY = hashlib.sha256().hexdigest()
COUNTS = ["n_convs", "n_children", "n_leaves", "saved_tokens"]
NODES = (
    "block long, open binary, parent binary, depth long, conv_id long, parent_conv_id long, "
    + ", ".join(f"{c} long" for c in COUNTS)
    + ", ends string, first array<binary>, sizes array<long>, last array<binary>"
)


def chain(keys: list[bytes]) -> list[bytes]:
    """A name for every beginning of a sequence, the empty one first."""
    names = [b""]
    for key in keys:
        names.append(hashlib.md5(names[-1] + key).digest())
    return names


def common(a: list[bytes], b: list[bytes]) -> int:
    """How many elements two sequences share at their beginning."""
    return next((k for k, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b)))


class Forest:
    """The tree over sorted, distinct sequences, without its nodes of one child.

    Union-find over the edges between neighbours, those with the longest common
    beginning first. Each merge joins two components at the length they share:
    there a node branches, unless the left component ends at that length itself.
    """

    def __init__(self, shared: np.ndarray, length: np.ndarray, least: np.ndarray):
        m = len(length)
        root, node = list(range(m)), list(range(m))
        self.low, self.high, self.top, self.least, self.up = list(range(m)), list(range(m)), length.tolist(), least.tolist(), [-1] * m

        def find(k: int) -> int:
            while root[k] != k:
                root[k] = k = root[root[k]]
            return k

        depth = shared.tolist()
        for edge in np.argsort(-shared[1:], kind="stable").tolist():
            left, right = find(edge), find(edge + 1)
            a, b = node[left], node[right]
            if self.top[a] > depth[edge + 1]:
                self.low.append(self.low[a])
                self.high.append(self.high[a])
                self.top.append(depth[edge + 1])
                self.least.append(self.least[a])
                self.up.append(-1)
                self.up[a] = a = len(self.up) - 1
            self.high[a], self.least[a], self.up[b] = self.high[b], min(self.least[a], self.least[b]), a
            root[right], node[left] = left, a


def block_nodes(rows: list[tuple], block: int) -> pd.DataFrame:
    """All nodes of the tree over ``rows``: sorted (keys, sizes, copies, least id, digest of ids).

    Beginnings of the first and of the last row may go on in neighbouring
    blocks. They have a name in ``open``, and counts that can be added up.
    """
    keys, sizes, copies, least, ends = zip(*rows)
    m, length = len(rows), np.array([len(k) for k in keys], np.int64)
    shared = np.array([0, *map(common, keys, keys[1:])], np.int64)
    copies = np.array(copies, np.int64)
    tree = Forest(shared, length, np.array(least, np.int64))
    low, high, top, smallest, up = (np.array(x, np.int64) for x in (tree.low, tree.high, tree.top, tree.least, tree.up))

    # Bytes of the first k turns of row r: byte[first[r] + k].
    first = np.cumsum(length + 1) - length - 1
    flat = np.zeros(int((length + 1).sum()), np.int64)
    flat[np.delete(np.arange(len(flat)), first)] = np.fromiter((x for s in sizes for x in s), np.int64, int(length.sum()))
    byte = np.cumsum(flat)
    byte -= np.repeat(byte[first], length + 1)
    whole = byte[first + length]

    def within(values: np.ndarray) -> np.ndarray:
        sums = np.append(0, np.cumsum(values))
        return sums[high + 1] - sums[low]

    convs, total = within(copies), within(copies * whole)
    leaves = within(np.append(shared[1:] != length[:-1], True).astype(np.int64))
    new = whole - byte[first + shared]  # bytes of turns that no earlier row begins with
    distinct = within(new) - new[low] + whole[low]
    children = np.bincount(up[up >= 0], minlength=len(up))

    # One row for every depth from below the node's parent down to the node.
    above = np.where(up >= 0, top[up], -1)
    each = top - above
    k = np.repeat(np.arange(len(up)), each)
    depth = np.arange(len(k)) - np.repeat(np.cumsum(each) - each, each) + above[k] + 1
    lead = byte[first[low[k]] + np.maximum(depth - 1, 0)]
    at_top, highest = depth == top[k], depth == above[k] + 1
    parent = np.where(highest, up[k], k)
    opened, parent_open = ((low[x] == 0) | (high[x] == m - 1) for x in (k, parent))
    left, right = chain(keys[0]), chain(keys[-1])

    def names(at: np.ndarray, depths: np.ndarray, wanted: np.ndarray) -> list[bytes | None]:
        return [(left if a == 0 else right)[d] if w and d >= 0 else None for a, d, w in zip(low[at].tolist(), depths.tolist(), wanted.tolist())]

    inner = (depth > 0) & ~parent_open
    found = pd.DataFrame({
        "block": block,
        "open": names(k, depth, opened),
        "parent": names(parent, depth - 1, parent_open),
        "depth": depth,
        "conv_id": smallest[k],
        "parent_conv_id": pd.array(smallest[parent], "Int64"),
        "n_convs": convs[k],
        "n_children": np.where(at_top, children[k], 1),
        "n_leaves": leaves[k],
        "saved_tokens": total[k] - convs[k] * lead - (distinct[k] - lead),
        "ends": [ends[r] if here else None for r, here in zip(low[k].tolist(), (at_top & (length[low[k]] == depth)).tolist())],
    })
    found.loc[~inner, "parent_conv_id"] = pd.NA
    edge = {"block": block, "first": list(keys[0]), "sizes": list(sizes[0]), "last": list(keys[-1])}
    return pd.concat([found.assign(first=None, sizes=None, last=None), pd.DataFrame([edge])], ignore_index=True).reindex(columns=[c.split()[0] for c in NODES.split(", ")])


def _trees(most: int) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    """Trees over successive blocks of about ``most`` turns of a task's sorted rows."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        block, held, turns = TaskContext.get().partitionId() << 32, [], 0
        for batch in batches:
            for row in batch.itertuples(index=False):
                held.append(tuple(row))
                turns += len(row[0]) + 1
                if turns > most:
                    yield block_nodes(held, block)
                    block, held, turns = block + 1, [], 0
        if held:
            yield block_nodes(held, block)

    return run


def _counted_twice(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """What two neighbouring blocks both count, to be taken off the beginnings that they share."""
    for batch in batches:
        out = []
        for first, sizes, last in zip(batch["first"], batch["sizes"], batch["before"]):
            shared = common(first, last)
            names, byte = chain(first[:shared]), np.cumsum([0, *sizes[:shared]]).tolist()
            out += [
                (names[d], names[d - 1] if d else None, d, 0, -int(d < shared), -int(len(last) == shared), byte[shared] - byte[max(0, d - 1)])
                for d in range(shared + 1)
            ]
        yield pd.DataFrame(out, columns=["open", "parent", "depth", *COUNTS])


def _sequences(turns: DataFrame, others: DataFrame | None, names: dict[str, str]) -> DataFrame:
    """(conv, keys, sizes, whole) of every conversation: digests and byte lengths of its turns, and a digest of all."""
    role, text = (F.coalesce(F.col(f"`{names[c]}`"), F.lit("")) for c in ("role", "text"))
    said = F.struct(
        F.col(f"`{names['turn']}`").alias("turn"), role.alias("role"),
        F.unhex(F.md5(F.concat(F.octet_length(role).cast("string"), F.lit(":"), role, text))).alias("key"),
        F.octet_length(text).cast("long").alias("size"),
    )
    conv = F.col(f"`{names['conv']}`").cast("long").alias("conv")
    rows = turns.select(conv, said.alias("said"))
    if others is not None:
        rows = rows.unionByName(others.select(conv), allowMissingColumns=True)
    rows = rows.where("conv is not null").groupBy("conv").agg(F.array_sort(F.collect_list("said")).alias("said"))
    return rows.select(
        "conv", F.col("said.key").alias("keys"), F.col("said.size").alias("sizes"),
        F.unhex(F.md5(F.array_join(F.transform("said.key", F.hex), ""))).alias("whole"),
    )


def prefix_tree(
    turns: DataFrame,
    others: DataFrame | None = None,
    id_col: str = "conv_id",
    turn_col: str = "turn",
    role_col: str = "role",
    text_col: str = "text",
    block_turns: int = TURNS,
) -> DataFrame:
    """A row for every distinct beginning of the conversations, from the empty one (the root) on.

    ``turns`` has a row for each turn, put in order by number, null first, then by
    role and text; null roles and texts count as empty. Turns without an id belong
    to no conversation. ``others`` may list conversations without turns. Ids are
    whole numbers. Without any conversation there is no root.

    Returns conv_id (the smallest that begins so), depth, parent_conv_id, n_convs,
    n_children, n_leaves (beginnings that nothing continues, itself included),
    saved_tokens (bytes of text that need no second reading if each beginning
    below is read once) and ends (SHA-256 of the ids of conversations that end
    here, ascending, with commas).

    Conversations are sorted by their turns' digests in ranges; a task needs the
    digests (24 bytes a turn) of one conversation at least, never the texts. Equal
    conversations are counted beforehand. Each block of neighbours becomes a tree;
    beginnings that reach over a block's border are added up by name.
    """
    convs = settle(_sequences(turns, others, {"conv": id_col, "turn": turn_col, "role": role_col, "text": text_col}), "conversations")
    few = convs.groupBy("whole", F.floor(F.col("conv") / IDS).alias("part")).agg(
        F.array_join(F.array_sort(F.collect_list("conv")).cast("array<string>"), ",").alias("ends"), F.count(F.lit(1)).alias("copies")
    )
    ends = digests_in_order(few, "whole", ["part"], ["ends"], ["copies"], between=",")
    distinct = convs.groupBy("whole").agg(F.min("conv").alias("least"), F.any_value(F.struct("keys", "sizes")).alias("s"))
    rows = distinct.join(ends, "whole").select("s.keys", "s.sizes", "copies", "least", "ends")
    nodes = settle(rows.repartitionByRange("keys").sortWithinPartitions("keys").mapInPandas(_trees(block_turns), NODES), "block-trees")

    borders = nodes.where("first is not null").select("first", "sizes", F.lag("last").over(Window.orderBy("first")).alias("before"))
    counts = ", ".join(f"{c} long" for c in COUNTS)
    twice = borders.where("before is not null").mapInPandas(_counted_twice, f"open binary, parent binary, depth long, {counts}")
    parts = nodes.where("open is not null").select("open", "parent", "depth", *COUNTS, "conv_id", "ends")
    merged = settle(
        parts.unionByName(twice, allowMissingColumns=True)
        .groupBy("open", "parent", "depth")
        .agg(*[F.sum(c).alias(c) for c in COUNTS], F.min("conv_id").alias("conv_id"), F.max("ends").alias("ends")),
        "merged-beginnings",
    )
    named = merged.select(F.col("open").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    across = merged.join(named, "parent", "left")

    # Nodes inside a block whose parent reaches beyond it: looked up block by block, so the root's many children don't meet.
    inside = nodes.where("open is null and depth is not null")
    here = nodes.where("open is not null").select("block", F.col("open").alias("parent")).join(named, "parent")
    below = inside.where("parent is not null").drop("parent_conv_id").join(here, ["block", "parent"])

    def result(df: DataFrame) -> DataFrame:
        ending: Column = F.coalesce("ends", F.lit(EMPTY)).alias("ends")
        return df.select("conv_id", "depth", "parent_conv_id", *COUNTS, ending)

    return result(across).union(result(below)).union(result(inside.where("parent is null")))
