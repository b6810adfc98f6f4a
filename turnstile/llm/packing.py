"""Packing of tokenized documents into sequences of a fixed length."""

from __future__ import annotations

import base64
from bisect import bisect_left, insort
from collections import Counter, defaultdict
from collections.abc import Iterator, Sequence
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, IntegerType, LongType, StructType

from turnstile.llm.bytebpe import PIECES
from turnstile.session import settle

#: Rows numbered in one go; a group of equal lengths is spread over so many.
ROWS_A_BUCKET = 100_000
#: Prices computed, and patterns taken at each price, before amounts are rounded.
PRICINGS, PATTERNS = 24, 48
STEP = 0.15

Pattern = tuple[tuple[int, int], ...]  # (length, copies) pairs that fit one sequence


@lru_cache(maxsize=1)
def _encoding(content: bytes, pieces: str) -> tiktoken.Encoding:
    ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, content.splitlines())}
    return tiktoken.Encoding("byte-level", pat_str=pieces, mergeable_ranks=ranks, special_tokens={})


def token_pieces(
    df: DataFrame, id_col: str, text_col: str, ranks_file: str, capacity: int = 2048, end_id: int = 0, pieces: str = PIECES.pattern
) -> DataFrame:
    """Token ids of every text and the end id after them, cut into pieces of at most ``capacity``.

    Returns (id, piece, start, length, ids): pieces count from 0, ``start`` is
    the number of the text's ids before the piece, ``ids`` holds little-endian
    32-bit ids. Only the first piece of a longer text may be shorter than
    ``capacity``. A null or empty text is the end id alone; a text that spells a
    special token is ordinary text.

    ``ranks_file`` lists the tokens of a byte-level vocabulary in base64 with
    their merge ranks. It is read here once and sent to the workers. The pattern
    ``pieces`` cuts a text into the strings that are encoded separately.
    """
    with open(ranks_file, "rb") as f:
        ranks = df.sparkSession.sparkContext.broadcast(f.read())
    end = np.array([end_id], "<u4").tobytes()
    rows = df.select(F.col(f"`{id_col}`"), F.col(f"`{text_col}`").alias("text" if id_col != "text" else "body"))
    schema = StructType([rows.schema[0]]).add("piece", IntegerType())
    schema = schema.add("start", LongType()).add("length", LongType()).add("ids", BinaryType())

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = _encoding(ranks.value, pieces)
        for batch in batches:
            out, size = [], 0
            for row, text in enumerate(batch.column(1)):
                ids = encoding.encode_to_numpy(text.as_py() or "", disallowed_special=()).astype("<u4").tobytes() + end
                n = len(ids) // 4
                edges = [0, *range((n - 1) % capacity + 1, n + 1, capacity)]
                out += [(row, k, a, b - a, ids[4 * a : 4 * b]) for k, (a, b) in enumerate(zip(edges, edges[1:]))]
                size += len(ids)
                if size > 1 << 23 or row == batch.num_rows - 1:
                    taken, *columns = zip(*out)
                    kinds = (pa.int32(), pa.int64(), pa.int64(), pa.binary())
                    arrays = [batch.column(0).take(pa.array(taken)), *map(pa.array, columns, kinds)]
                    yield pa.RecordBatch.from_arrays(arrays, names=schema.names)
                    out, size = [], 0

    return rows.mapInArrow(cut, schema)


def _fill(prices: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Knapsack by dynamic programming: for each room, the last length of its dearest filling (0: none).

    ``prices`` has the price of each length, -inf for lengths that don't occur.
    """
    room = len(prices) - 1
    best, last = np.zeros(room + 1), np.zeros(room + 1, np.int64)
    for c in range(1, room + 1):
        worth = prices[1 : c + 1] + best[c - 1 :: -1] if c > 1 else prices[1:2]
        k = int(worth.argmax())
        if worth[k] > best[c - 1]:
            best[c], last[c] = worth[k], k + 1
        else:
            best[c], last[c] = best[c - 1], 0
    return best, last


def _pattern(last: np.ndarray, length: int) -> Pattern:
    """The dearest filling of one sequence that has a piece of ``length``."""
    found, room = Counter({length: 1}), len(last) - 1 - length
    while room > 0:
        found[int(last[room])] += bool(last[room])
        room -= int(last[room]) or 1
    return tuple(sorted((n, k) for n, k in found.items() if k))


def _amounts(counts: np.ndarray) -> dict[Pattern, float]:
    """Fractional solution of the configuration linear program: how often to use each pattern.

    Multiplicative weights: every length has a price, at first its share of a
    sequence. Each pricing finds the dearest patterns; lengths that they cover
    become cheaper, so that later patterns turn to the others.
    """
    there = counts > 0
    prices = np.where(there, np.arange(len(counts)) / (len(counts) - 1), -np.inf)
    covered, amounts = np.zeros(len(counts)), defaultdict(float)
    for _ in range(PRICINGS):
        _, last = _fill(prices)
        share = np.where(there, covered / np.maximum(counts, 1), np.inf)
        before = covered.copy()
        for length in np.argsort(share, kind="stable")[: min(PATTERNS, int(there.sum()))]:
            pattern = _pattern(last, int(length))
            amount = STEP * min(counts[n] / k for n, k in pattern)
            amounts[pattern] += amount
            for n, k in pattern:
                covered[n] += amount * k
        prices = prices * np.exp(-STEP * (covered - before) / np.maximum(counts, 1))
    scale = (counts * np.arange(len(counts))).sum() / (covered * np.arange(len(counts))).sum()
    return {p: x * scale for p, x in amounts.items()}


def _best_fit(counts: np.ndarray) -> Counter[Pattern]:
    """Longest piece first, each into the fullest sequence that still has room for it.

    Sequences filled alike are handled together, so the work depends on the
    number of lengths and not on the number of pieces.
    """
    open_, groups = [], []  # sorted (room, group), and each group's (filling, sequences)

    def put(room: int, filling: Pattern, times: int) -> None:
        if times:
            insort(open_, (room, len(groups)))
            groups.append((filling, times))

    for length in range(len(counts) - 1, 0, -1):
        n = int(counts[length])
        while n:
            at = bisect_left(open_, (length, -1))
            new = at == len(open_)
            room, (filling, times) = (len(counts) - 1, ((), n)) if new else (open_[at][0], groups[open_.pop(at)[1]])
            each = min(room // length, n)
            filled = min(times, n // each)
            n -= each * filled
            put(room - each * length, ((length, each), *filling), filled)
            if not new:
                put(room, filling, times - filled)
    used = Counter()
    for _, k in open_:
        used[groups[k][0]] += groups[k][1]
    return used


def _rounded(counts: np.ndarray, slack: int) -> Counter[Pattern]:
    """Whole sequences from the linear program's amounts, from patterns that leave at most ``slack`` tokens free.

    Amounts are rounded down, the pieces left are planned again until hardly any
    can be placed so, and the rest goes by best fit.
    """
    left, used = counts.copy(), Counter()
    while total := int(left.sum()):
        amounts = {p: x for p, x in _amounts(left).items() if sum(n * k for n, k in p) >= len(left) - 1 - slack}
        for pattern, amount in sorted(amounts.items(), key=lambda x: -sum(n * k for n, k in x[0])):
            times = min(int(amount), *(int(left[n]) // k for n, k in pattern))
            if times:
                used[pattern] += times
                for n, k in pattern:
                    left[n] -= k * times
        if left.sum() > 0.9 * total:
            break
    used.update(_best_fit(left))
    return used


def plan(counts: np.ndarray) -> Counter[Pattern]:
    """Patterns, and how many sequences follow each, that place ``counts[n]`` pieces of each length n.

    The capacity is ``len(counts) - 1``. Where full sequences can be had, using
    only those is best; otherwise looser patterns are needed. Best fit alone is
    tried too, since rounding may cost more than the linear program gains. The
    plan with the fewest sequences counts.
    """
    left = counts.astype(np.int64)
    full = Counter({((len(left) - 1, 1),): int(left[-1])})  # full pieces have a sequence each
    left[-1] = 0
    plans = [_rounded(left, 0), _rounded(left, len(left)), _best_fit(left)]
    best = min(plans, key=lambda used: sum(used.values()))
    return +(full + best)


def pack(df: DataFrame, keys: Sequence[str], length_col: str, capacity: int) -> DataFrame:
    """Place every row of ``length_col`` tokens in a sequence of ``capacity``, in as few sequences as can be.

    Adds ``sequence_id`` and ``offset``; offsets leave no gap. Rows whose length
    is null, under 1 or over ``capacity`` get nulls. ``keys`` should tell rows
    apart; rows equal in them are placed one by one all the same.

    The plan is made on the counts of each length, ``capacity`` numbers at most.
    Rows of one length are numbered in many buckets at once, and each looks up
    its number in the plan, whose size depends on ``capacity`` alone.
    """
    length = F.col(f"`{length_col}`")
    bucket = F.pmod(F.xxhash64(*[F.col(f"`{k}`") for k in keys]), F.lit(max(1, df.count() // ROWS_A_BUCKET))).alias("_bucket")
    row = F.struct(*[F.col(f"`{c}`") for c in df.columns]).alias("_row")
    marked = df.select(row, F.when(length.between(1, capacity), length).cast("int").alias("_length"), bucket)
    counts = settle(marked.groupBy("_length", "_bucket").agg(F.count(F.lit(1)).alias("_n")), "length-counts")
    earlier = Window.partitionBy("_length").orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select(
        F.col("_length").alias("_l"), F.col("_bucket").alias("_b"), F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before")
    )
    histogram = np.zeros(capacity + 1, np.int64)
    for r in counts.where("_length is not null").groupBy("_length").agg(F.sum("_n").alias("n")).collect():
        histogram[r["_length"]] = r["n"]

    # One entry for each pattern and length: the ranks from `first` on of that length go there.
    entries, used, sequences = [], np.zeros(capacity + 1, np.int64), 0
    for pattern, times in sorted(plan(histogram).items()):
        offset = 0
        for length, copies in pattern:
            entries.append(((length << 40) + int(used[length]), sequences, copies, offset))
            used[length] += copies * times
            offset += copies * length
        sequences += times
    first, sequence, copies, offset = np.array(sorted(entries) or [(0, 0, 1, 0)], np.int64).T

    @F.pandas_udf("sequence_id long, offset long")
    def place(length: pd.Series, rank: pd.Series) -> pd.DataFrame:
        here = length.notna().to_numpy()
        n = length.fillna(0).to_numpy(np.int64)
        at = np.maximum(np.searchsorted(first, (n << 40) + rank.to_numpy(np.int64), "right") - 1, 0)
        k = (n << 40) + rank.to_numpy(np.int64) - first[at]
        out = pd.DataFrame({"sequence_id": sequence[at] + k // copies[at], "offset": offset[at] + k % copies[at] * n})
        return out.astype("Int64").where(pd.Series(here), pd.NA)

    rank = F.row_number().over(Window.partitionBy("_length", "_bucket").orderBy(*[F.col("_row")[k] for k in keys])) - 1
    return (
        marked.join(starts, F.col("_length").eqNullSafe(F.col("_l")) & (F.col("_bucket") == F.col("_b")))
        .withColumn("_rank", F.col("_before") + rank)
        .withColumn("_place", place("_length", "_rank"))
        .select(*[F.col("_row")[c].alias(c) for c in df.columns if c not in ("sequence_id", "offset")], "_place.*")
    )
