"""Removal of long byte strings that an earlier place in the corpus already has."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from turnstile.llm.seeds import batched, doc_id, documents, repeated, slide_least
from turnstile.session import settle

BASE = 0x9E3779B97F4A7C15
BATCH = 1 << 21
PLACE_BITS = np.uint64(27)  # places of a batch, which ends with a text of at most 64 MB
#: Different surroundings of one seed that are sorted together in one task.
TOGETHER = 20_000
SORTED_BYTES = 1 << 20


def seed_bytes(least: int) -> int:
    """Length of the grams that seeds are chosen from."""
    return max(1, least // 3)


def anchors(texts: list[bytes], least: int) -> tuple[np.ndarray, ...]:
    """Seeds of every ``least``-byte string of the texts: (text, seed, around, low, size, inside).

    Each such string holds many grams; the one with the smallest hash, leftmost
    of equals, is its seed. Equal strings have equal seeds at the same place.
    The strings that share a seed cover ``size`` bytes from ``low`` on, whose
    hash, with that of what lies left of the seed, is ``around``. The seed begins
    ``inside`` bytes after ``low``.
    """
    gram = seed_bytes(least)
    data = np.frombuffer(b"".join(texts), np.uint8)
    edges = np.cumsum([0, *map(len, texts)])
    if len(data) < least:
        return tuple(np.zeros(0, np.int64) for _ in range(6))
    powers = np.full(len(data), BASE, np.uint64)
    powers[0] = 1
    inverse = np.full(len(data), pow(BASE, -1, 2**64), np.uint64)
    inverse[0] = 1
    powers, inverse = np.cumprod(powers), np.cumprod(inverse)
    letters = (np.arange(1, 257, dtype=np.uint64) * np.uint64(0xBF58476D1CE4E5B9)) ^ np.uint64(0x94D049BB133111EB)
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(letters[data] * powers)])
    hashes = (sums[gram:] - sums[:-gram]) * inverse[: len(data) - gram + 1]
    hashes = (hashes ^ (hashes >> np.uint64(31))) * np.uint64(0xD6E8FEB86659FD93)
    places = np.arange(len(hashes), dtype=np.uint64)
    keys = (hashes >> PLACE_BITS << PLACE_BITS) | places
    chosen = (slide_least(keys, least - gram + 1) & ((np.uint64(1) << PLACE_BITS) - np.uint64(1))).astype(np.int64)
    starts = np.arange(len(chosen))
    text = np.searchsorted(edges, starts, "right") - 1
    valid = np.flatnonzero(starts + least <= edges[text + 1])
    if not len(valid):
        return tuple(np.zeros(0, np.int64) for _ in range(6))
    new = np.flatnonzero(np.diff(chosen[valid], prepend=-1) | np.diff(text[valid], prepend=-1))
    low, high = valid[new], valid[np.append(new[1:], len(valid)) - 1]
    at, text = chosen[low], text[low]
    around = (sums[high + least] - sums[low]) * inverse[low] + (at - low).astype(np.uint64) * np.uint64(BASE)
    return text, hashes[at].view(np.int64), around.view(np.int64), low - edges[text], high - low + least, at - low


def suffix_order(data: np.ndarray, depth: int) -> np.ndarray:
    """Suffixes sorted by their first ``depth`` bytes at least."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)]).astype(np.uint64)
    rank, known = np.zeros(len(data), np.uint64), 7
    for k in range(known):
        rank = rank << np.uint64(8) | padded[k : k + len(data)]
    while True:
        order = np.argsort(rank, kind="stable")
        if known >= depth:
            return order
        dense = np.empty(len(data), np.uint64)
        dense[order] = np.cumsum(np.diff(rank[order], prepend=rank[order[:1]]) != 0)
        after = np.zeros(len(data), np.uint64)
        after[:-known] = dense[known:] + np.uint64(1)
        rank, known = dense << np.uint64(32) | after, 2 * known


def common_prefix_classes(data: np.ndarray, least: int) -> np.ndarray:
    """A class for each place, the same for places whose next ``least`` bytes are equal.

    Works on the Burrows-Wheeler transform. An interval holds the suffixes that
    begin with one string; putting each possible byte before the string gives
    intervals of strings one longer. Where such an interval ends, neighbours in
    suffix order part, after one byte more in each round. Ends that are known
    already need no further extension. After ``least`` rounds the neighbours
    that have not parted share as many bytes.
    """
    n = len(data)
    order = suffix_order(data, least + 1)
    before = data[order - 1]
    by_byte = np.argsort(before, kind="stable")
    extended = np.empty(n, np.int64)  # where the suffix goes with its preceding byte in front
    extended[by_byte] = np.arange(n)
    same = before[by_byte[1:]] == before[by_byte[:-1]]
    following, preceding = np.full(n, n), np.full(n, -1)
    following[by_byte[:-1][same]] = by_byte[1:][same]
    preceding[by_byte[1:][same]] = by_byte[:-1][same]
    parted = np.zeros(n + 1, bool)
    parted[[0, n]] = True
    low, high = np.array([0]), np.array([n])
    for _ in range(least):
        size = high - low
        member = np.arange(size.sum()) + np.repeat(low - (np.cumsum(size) - size), size)
        starts = np.sort(extended[member[preceding[member] < np.repeat(low, size)]])
        ends = np.sort(extended[member[following[member] >= np.repeat(high, size)]]) + 1
        new = ~parted[ends]
        parted[ends[new]] = True
        low, high = starts[new], ends[new]
        if not len(low):
            break
    classes = np.empty(n, np.int64)
    classes[order] = np.cumsum(parted[:n])
    return classes


def _runs(places: np.ndarray) -> list[tuple[int, int]]:
    """First and last of each run of successive numbers."""
    cuts = np.flatnonzero(np.diff(places) != 1)
    return list(zip(places[np.append(0, cuts + 1)].tolist(), places[np.append(cuts, len(places) - 1)].tolist())) if len(places) else []


def earlier_elsewhere(rows: pd.DataFrame, least: int) -> list[list[tuple[int, int]]]:
    """For each surrounding (bytes, doc, low): runs of starts whose string is also at an earlier (doc, start)."""
    lengths = rows["bytes"].map(len).to_numpy()
    data = np.frombuffer(b"\0".join(rows["bytes"]) + b"\0", np.uint8)
    first = np.cumsum(lengths + 1) - lengths - 1
    starts = lengths - least + 1
    row = np.repeat(np.arange(len(rows)), starts)
    offset = np.arange(len(row)) - np.repeat(np.cumsum(starts) - starts, starts)
    kind = common_prefix_classes(data, least)[first[row] + offset]
    doc, start = rows["doc"].to_numpy()[row], rows["low"].to_numpy()[row] + offset
    order = np.lexsort((start, doc, kind))
    k, d, s = kind[order], doc[order], start[order]
    begins = np.flatnonzero(np.diff(k, prepend=-1))
    lead = np.repeat(begins, np.diff(np.append(begins, len(k))))
    later = np.zeros(len(row), bool)
    later[order] = (d != d[lead]) | (s != s[lead])
    edges = np.append(0, np.cumsum(starts))
    return [_runs(np.flatnonzero(later[a:b])) for a, b in zip(edges, edges[1:])]


def may_share(rows: list, least: int) -> list:
    """Those of one seed's surroundings (with ``bytes`` and ``inside``) that can have a ``least``-byte string in common.

    Such a string has the seed at the same place in both. What it holds beside the
    seed lies at least half on one side, so the two agree there for that length.
    """
    gram = seed_bytes(least)
    half = (least - gram + 1) // 2
    sides = []
    for r in rows:
        text, at = r["bytes"], r["inside"]
        left, right = bytes(text[max(0, at - half) : at]), bytes(text[at + gram : at + gram + half])
        sides.append([(side, part) for side, part in enumerate((left, right)) if len(part) == half])
    seen = Counter(key for keys in sides for key in keys)
    return [r for r, keys in zip(rows, sides) if any(seen[key] > 1 for key in keys)]


def _compare(shared: DataFrame, least: int) -> DataFrame:
    """What the first place of each surrounding holds that is older still: (seed, around, runs of starts).

    ``shared`` has the surroundings (seed, around, doc, low, inside, bytes) of seeds that
    have several, and their number ``others``.
    """
    groups = shared.where(F.col("others") <= TOGETHER).groupBy("seed").agg(F.collect_list(F.struct("around", "doc", "low", "inside", "bytes")).alias("rows"))

    def sort_together(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held, size = [], 0
        for batch in batches:
            for seed, all_ in zip(batch["seed"], batch["rows"]):
                rows = may_share(all_, least)
                held += [(seed, r["around"], bytes(r["bytes"]), r["doc"], r["low"]) for r in rows]
                size += sum(len(r["bytes"]) for r in rows)
                if size > SORTED_BYTES:
                    yield older(held)
                    held, size = [], 0
        if held:
            yield older(held)

    def older(held: list[tuple]) -> pd.DataFrame:
        rows = pd.DataFrame(held, columns=["seed", "around", "bytes", "doc", "low"])
        runs = [[{"a": a, "b": b} for a, b in r] for r in earlier_elsewhere(rows, least)]
        return rows[["seed", "around"]].assign(runs=runs)[[len(r) > 0 for r in runs]]

    few = groups.mapInPandas(sort_together, "seed long, around long, runs array<struct<a: int, b: int>>")
    # Seeds with very many surroundings: every string by itself, summed before it moves.
    strings = shared.where(F.col("others") > TOGETHER).select(
        "seed", "around", "doc", "low", "bytes", F.explode(F.sequence(F.lit(0), F.length("bytes") - least)).alias("a")
    )
    strings = strings.select(
        "seed", "around", "a", F.sha2(F.substring("bytes", F.col("a") + 1, F.lit(least)), 256).alias("string"),
        F.struct("doc", (F.col("low") + F.col("a")).alias("start")).alias("place"),
    )
    oldest = strings.groupBy("string").agg(F.min("place").alias("oldest"), F.count(F.lit(1)).alias("n")).where("n > 1")
    later = strings.join(oldest, "string").where("place != oldest").groupBy("seed", "around")
    return few.union(later.agg(F.collect_list(F.struct("a", F.col("a").alias("b"))).alias("runs")))


def remove_repeated(df: DataFrame, id_col: str = "doc_id", text_col: str = "text", least: int = 100) -> DataFrame:
    """Remove every byte of a ``least``-byte string that also starts earlier in the corpus.

    Texts are taken as UTF-8. Earlier means a smaller id, or an earlier start in
    the same text; strings may overlap and are judged on the input. Returns (id,
    kept binary, removed array<struct<a, b>>), ``removed`` being the maximal runs
    of bytes from a up to b. A null text counts as empty, a null id comes first,
    and rows equal in id and text don't remove each other's bytes.

    Only strings around seeds that occur twice can repeat. Equal surroundings of
    a seed are kept once, with their first place: the strings of all others are
    repeats. Different surroundings that agree on one side of the seed are
    compared in suffix order.
    """
    docs = documents(df, id_col, text_col)

    def seeds(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for before, texts in batched((t.encode() for t in batch["text"]), BATCH):
                text, seed, around, low, size, inside = anchors(texts, least)
                rows = before + text
                yield pd.DataFrame({"seed": seed, "around": around, "doc": batch["doc"].to_numpy()[rows], "body": batch["body"].to_numpy()[rows], "low": low, "size": size, "inside": inside})

    places = docs.mapInPandas(seeds, "seed long, around long, doc long, body int, low int, size int, inside int")
    places = repeated(places, "seeds")
    once = settle(
        places.groupBy("seed", "around").agg(F.min(F.struct("doc", "low", "body", "size", "inside")).alias("first"), F.count(F.lit(1)).alias("n")),
        "surroundings",
    )
    several = settle(once.groupBy("seed").agg(F.count(F.lit(1)).alias("others")).where("others > 1"), "seeds-to-compare")
    wanted = once.join(several, "seed").groupBy("first.doc", "first.body").agg(
        F.collect_list(F.struct("seed", "around", "others", "first.low", "first.size", "first.inside")).alias("wanted")
    )
    utf8 = docs.select("doc", "body", F.encode("text", "UTF-8").alias("utf8"))
    cut = F.transform("wanted", lambda w: F.struct(w["seed"], w["around"], w["others"], w["low"], w["inside"], F.substring(F.col("utf8"), w["low"] + 1, w["size"]).alias("bytes")))
    shared = utf8.join(settle(wanted, "wanted"), ["doc", "body"]).select("doc", F.explode(cut).alias("w")).select("doc", "w.*")
    runs = settle(_compare(settle(shared, "bytes-to-compare"), least), "older-strings")
    firsts = once.join(runs, ["seed", "around"], "left").where("n > 1 or runs is not null").select("seed", "around", "first", "runs")
    whole = F.array(F.struct(F.col("low").alias("a"), (F.col("low") + F.col("size")).alias("b")))
    partly = F.transform("runs", lambda r: F.struct((F.col("low") + r["a"]).alias("a"), (F.col("low") + r["b"] + least).alias("b")))
    is_first = (F.col("doc") == F.col("first.doc")) & (F.col("low") == F.col("first.low"))
    covered = settle(
        places.join(settle(firsts, "first-places"), ["seed", "around"])
        .select("doc", "body", F.explode(F.when(is_first, partly).otherwise(whole)).alias("run"))
        .groupBy("doc", "body")
        .agg(F.sort_array(F.collect_set("run")).alias("runs")),
        "covered",
    )

    @F.pandas_udf("kept binary, removed array<struct<a: int, b: int>>")
    def keep(texts: pd.Series, runs: pd.Series) -> pd.DataFrame:
        out = []
        for text, found in zip(texts, runs):
            kept, removed, end = [], [], 0
            for r in found if found is not None else ():
                if removed and r["a"] <= end:
                    removed[-1]["b"] = end = max(end, r["b"])
                else:
                    removed.append({"a": r["a"], "b": r["b"]})
                    end = r["b"]
            at = 0
            for r in removed:
                kept.append(text[at : r["a"]])
                at = r["b"]
            out.append((b"".join([*kept, text[at:]]), removed))
        return pd.DataFrame(out, columns=["kept", "removed"])

    return utf8.join(covered, ["doc", "body"], "left").select(doc_id().alias(id_col), keep("utf8", "runs").alias("k")).select(id_col, "k.*")
