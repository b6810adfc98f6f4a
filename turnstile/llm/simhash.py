"""Near-duplicate documents by SimHash fingerprints, compared many at a time on bit planes."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from turnstile.llm.components import connected
from turnstile.session import settle

BITS = 64
ALL = np.uint64(2**64 - 1)
#: Member-and-word entries compared in one go; bounds the memory of a task.
ENTRIES = 1 << 18


def fingerprint(text: str | None, words_per_shingle: int) -> int:
    """The signed 64-bit SimHash of a text: bit i is set if over half of its shingle hashes have it set.

    Words are runs of anything but ASCII white space, A-Z in lower case. Fewer
    words than a shingle needs make one shingle; no words make zero.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    runs = zip(*(words[k:] for k in range(min(words_per_shingle, len(words)))))
    hashes = np.fromiter((xxhash.xxh64_intdigest(s, 42) for s in map(b" ".join, runs)), np.dtype("<u8"))
    ones = np.zeros(BITS, np.int64)
    for part in np.array_split(hashes, len(hashes) // 65_536 + 1):
        ones += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int32)
    return int(np.packbits(ones * 2 > len(hashes), bitorder="little").view("<i8")[0])


def fingerprints(df: DataFrame, text_col: str, words_per_shingle: int, name: str = "fingerprint") -> DataFrame:
    """Add the SimHash of ``text_col`` as a bigint column."""

    @F.pandas_udf(LongType())
    def simhash(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint(t, words_per_shingle) for t in texts], dtype="int64")

    return df.withColumn(name, simhash(F.col(f"`{text_col}`")))


def _planes(groups: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Fingerprints of all groups laid out vertically.

    Returns the values in slots of 64 (each group starts a slot of its own), the
    bit planes (64, slots), and the number of values in each slot.
    """
    slots = [-(-len(g) // 64) for g in groups]
    first = np.cumsum([0, *slots])
    values = np.zeros(first[-1] * 64, np.uint64)
    sizes = np.zeros(first[-1], np.int64)
    for g, at, n in zip(groups, first, slots):
        values[at * 64 : at * 64 + len(g)] = g
        sizes[at : at + n] = 64
        sizes[at + n - 1] = len(g) - 64 * (n - 1)
    planes = np.stack(
        [np.packbits((values >> np.uint64(p)).astype(np.uint8) & 1, bitorder="little").view("<u8") for p in range(BITS)]
    )
    return values, planes, sizes


def _within(queries: np.ndarray, slots: np.ndarray, planes: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """For each query and slot of 64 values: a word whose bits say which values lie within ``radius``.

    Distances are carry-save counters, one bit of all 64 distances per word.
    They start so high that a carry leaves the top at ``radius + 1``. Entries
    whose 64 distances have all passed the radius are abandoned on the way.
    Returns the entries that are left and their words.
    """
    digits = max(1, radius.bit_length())
    start = 2**digits - 1 - radius
    entries = np.arange(len(queries))
    count = [np.full(len(queries), ALL if start >> d & 1 else np.uint64(0)) for d in range(digits)]
    over = np.zeros(len(queries), np.uint64)
    for p in range(BITS):
        carry = planes[p, slots] ^ (((queries >> np.uint64(p)) & np.uint64(1)) * ALL)
        for d in range(digits):
            count[d], carry = count[d] ^ carry, count[d] & carry
        over |= carry
        if p % 8 == 7:
            alive = over != ALL
            if not alive.all():
                entries, queries, slots, over = entries[alive], queries[alive], slots[alive], over[alive]
                count = [c[alive] for c in count]
    return entries, ~over


def merge(labels: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Join the classes of each a and b in ``labels``, which points every member at its class's smallest."""
    while (labels[a] != labels[b]).any():
        low, high = np.minimum(labels[a], labels[b]), np.maximum(labels[a], labels[b])
        np.minimum.at(labels, high, low)
        while (labels[labels] != labels).any():
            labels[:] = labels[labels]


def close_groups(groups: list[np.ndarray], radius: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Links (value, smallest value reachable) that connect all values of a group lying within ``radius``."""
    values, planes, sizes = _planes(groups)
    last = np.repeat(np.cumsum([-(-len(g) // 64) for g in groups]), [-(-len(g) // 64) for g in groups])
    members = np.flatnonzero(np.arange(len(values)) % 64 < np.repeat(sizes, 64))
    work = last[members // 64] - members // 64  # a member meets its own slot and the later ones
    labels = np.arange(len(values))
    ends = np.cumsum(work)
    at = 0
    while at < len(members):
        to = max(at + 1, int(np.searchsorted(ends, (ends[at - 1] if at else 0) + ENTRIES, "right")))
        who = np.repeat(members[at:to], work[at:to])
        slots = who // 64 + np.arange(len(who)) - np.repeat(np.cumsum(work[at:to]) - work[at:to], work[at:to])
        left, near = _within(values[who], slots, planes, radius)
        who, slots = who[left], slots[left]
        near &= ALL >> (64 - sizes[slots]).astype(np.uint64)
        own = slots == who // 64
        near[own] &= ~((np.uint64(2) << (who[own] % 64).astype(np.uint64)) - np.uint64(1))
        full = near != 0
        bits = np.unpackbits(near[full].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        entry, bit = np.nonzero(bits)
        merge(labels, who[full][entry], slots[full][entry] * 64 + bit)
        at = to
    linked = np.flatnonzero(labels != np.arange(len(labels)))
    yield values[linked].view(np.int64), values[labels[linked]].view(np.int64)


def _agreeing_parts(radius: int, agree: int = 4) -> list[int]:
    """Bit masks such that two fingerprints within ``radius`` bits agree on all bits of at least one.

    The 64 bits are cut into ``radius + agree`` parts; at most ``radius`` parts differ.
    """
    edges = np.linspace(0, BITS, radius + agree + 1).round().astype(int)
    parts = [(1 << int(b)) - (1 << int(a)) for a, b in zip(edges, edges[1:])]
    masks = [sum(chosen) for chosen in combinations(parts, agree)]
    return [m - 2**64 if m >= 2**63 else m for m in masks]


def simhash_components(
    df: DataFrame, id_col: str = "doc_id", text_col: str = "text", words_per_shingle: int = 3, radius: int = 2
) -> DataFrame:
    """Group documents whose fingerprints link up in steps of at most ``radius`` differing bits.

    Returns (id, fingerprint bigint, component_id), one row per input row; the
    component is named by its smallest id. Equal fingerprints are compared once,
    whatever their number. Null and empty texts have fingerprint zero and link
    like any other; null ids never name a component unless it has no other id.

    Distinct fingerprints meet in groups that agree on two thirds of their bits.
    With the standard radius of 2, that leaves 22 bits at most, so a group never
    holds more than 4 million values (34 MB), however many documents there are.
    """
    prints = settle(
        fingerprints(df.select(F.col(f"`{id_col}`").alias("doc"), F.col(f"`{text_col}`").alias("body")), "body", words_per_shingle)
        .select("doc", "fingerprint"),
        "fingerprints",
    )
    distinct = settle(prints.groupBy("fingerprint").agg(F.min("doc").alias("first")), "distinct-fingerprints")
    keys = [F.struct(F.lit(i).alias("part"), F.col("fingerprint").bitwiseAND(F.lit(m)).alias("bits")) for i, m in enumerate(_agreeing_parts(radius))]
    groups = (
        distinct.select("fingerprint", F.explode(F.array(*keys)).alias("key"))
        .groupBy("key")
        .agg(F.sort_array(F.collect_set("fingerprint")).alias("members"))
        .where(F.size("members") > 1)
        .select("members")
        .distinct()
    )

    def links(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for a, b in close_groups([np.asarray(m, np.int64).view(np.uint64) for m in batch["members"]], radius):
                yield pd.DataFrame({"a": a, "b": b})

    classes = connected(groups.mapInPandas(links, "a bigint, b bigint"))
    linked = distinct.join(classes.withColumnRenamed("node", "fingerprint"), "fingerprint")
    names = linked.groupBy("component").agg(F.min("first").alias("least"))
    named = settle(linked.join(names, "component").select("fingerprint", "least"), "components")
    whole = settle(
        distinct.join(named, "fingerprint", "left").select("fingerprint", F.coalesce("least", "first").alias("component_id")),
        "components",
    )
    return prints.join(whole, "fingerprint").select(F.col("doc").alias(id_col), "fingerprint", "component_id")
