"""Near-duplicate passages: stretches of text that an earlier document has with few changes."""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from turnstile.llm.seeds import batched, doc_id, documents, repeated, slide_least
from turnstile.session import release, settle

SHINGLE = 5
PLACE_BITS = 22
PLACES = np.uint64((1 << PLACE_BITS) - 1)
SCATTER = 0x2C1B3D  # odd: places are scattered one to one, so that equal shingles have no order of their own
#: Hash functions; a passage is a candidate if any two of them agree.
FUNCTIONS = 4
#: Shingles signed in one go; with the stretch that overlaps the next ones they must have places of their own.
PART = 1 << 21
BATCH = 1 << 20
REMEMBERED = 500_000
#: Different surroundings of one seed that are compared in one task.
TOGETHER = 4096


class WordHashes(dict):
    def __missing__(self, word: str) -> int:
        self[word] = found = xxhash.xxh64_intdigest(word)
        return found

    def shingles(self, text: str) -> np.ndarray:
        """Hashes of every run of five words, letter case aside."""
        words = text.lower().split()
        if len(self) > REMEMBERED:
            self.clear()
        hashes = np.fromiter(map(self.__getitem__, words), np.uint64, len(words))
        total = np.zeros(max(0, len(words) - SHINGLE + 1), np.uint64)
        for k in range(SHINGLE if len(total) else 0):
            total = (total ^ hashes[k : k + len(total)]) * np.uint64(0x9E3779B97F4A7C15)
            total ^= total >> np.uint64(29)
        return total


class CompactWindows:
    """All stretches of at least ``width`` shingles, grouped by where their smallest hash lies.

    The nodes of the Cartesian tree over the hashes: every stretch within a
    node's span that holds its centre has the centre's hash as its minimum. Only
    nodes that span ``width`` shingles matter; they are the minima of some
    stretch of that width, and so are all nodes above them.
    """

    def __init__(self, keys: np.ndarray, width: int):
        back = np.uint64(pow(SCATTER, -1, 1 << PLACE_BITS))
        self.centre = np.unique((np.unique(slide_least(keys, width)) & PLACES) * back & PLACES).astype(np.int64)
        self.key = keys[self.centre]
        n = len(self.key)
        before, after, open_ = [-1] * n, [n] * n, []
        for k, key in enumerate(self.key.tolist()):
            while open_ and open_[-1][0] > key:
                after[open_.pop()[1]] = k
            if open_:
                before[k] = open_[-1][1]
            open_.append((key, k))
        before, after = np.array(before, np.int64), np.array(after, np.int64)
        places, heights = np.concatenate([self.centre, [len(keys), -1]]), np.append(self.key, [0, 0]).astype(np.uint64)
        self.low, self.high = places[before] + 1, places[after] - 1
        self.above = np.where(heights[before] > heights[after], before, after)
        self.above[(before < 0) & (after == n)] = -1
        self.real = self.key > PLACES  # breaks between texts are no shingles

    def joined(self, other: CompactWindows, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Pairs of own and other nodes that share a stretch of ``width`` shingles with both centres."""
        own = np.flatnonzero(self.real)
        right = np.searchsorted(other.centre, self.centre[own], "right")
        left, right = np.maximum(right - 1, 0), np.minimum(right, len(other.centre) - 1)
        node = np.where(other.key[left] >= other.key[right], left, right)
        mine, theirs = [], []
        while len(own):
            low, high, centre = self.low[own], self.high[own], other.centre[node]
            within = (low <= centre) & (centre <= high)
            long = np.minimum(high, other.high[node]) - np.maximum(low, other.low[node]) + 1 >= width
            holds = (other.low[node] <= self.centre[own]) & (self.centre[own] <= other.high[node])
            holds &= np.abs(self.centre[own] - centre) < width  # else only longer stretches have both
            mine.append(own[within & long & holds])
            theirs.append(node[within & long & holds])
            spent = ~within & (other.low[node] <= low) & (high <= other.high[node])
            up = other.above[node]
            on = ~spent & (up >= 0) & other.real[up]
            own, node = own[on], up[on]
        return np.concatenate([np.zeros(0, np.int64), *mine]), np.concatenate([np.zeros(0, np.int64), *theirs])


def _signed(hashes: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """(seed, at) of the stretches of one part, which begins and ends with a break."""
    scattered = np.arange(len(hashes), dtype=np.uint64) * np.uint64(SCATTER) & PLACES
    out = []
    trees = []
    for k in range(1, FUNCTIONS + 1):
        mixed = (hashes ^ np.uint64(k * 0x632BE59BD9B4E019 % 2**64)) * np.uint64(0xFF51AFD7ED558CCD)
        mixed = (mixed ^ mixed >> np.uint64(33)) | np.uint64(1 << PLACE_BITS)
        trees.append(CompactWindows(np.where(hashes == 0, 0, mixed & ~PLACES) | scattered, width))
    for pair, (one, two) in enumerate(combinations(trees, 2)):
        mine, theirs = one.joined(two, width)
        a, b = one.centre[mine], two.centre[theirs]
        seed = (hashes[a] * np.uint64(3) ^ hashes[b]) * np.uint64(0xC4CEB9FE1A85EC53) + np.uint64(pair)
        out.append((seed.view(np.int64), np.minimum(a, b)))
    return tuple(map(np.concatenate, zip(*out)))


def signatures(shingles: list[np.ndarray], width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(text, seed, at): pairs of minimum hashes that stretches of ``width`` shingles have, and where they lie."""
    zero = np.zeros(1, np.uint64)
    hashes = np.concatenate([zero, *[x for s in shingles for x in (s, zero)]])[1:-1]
    edges = np.cumsum([0, *(len(s) + 1 for s in shingles)])
    out = [(np.zeros(0, np.int64), np.zeros(0, np.int64))]
    for start in range(0, len(hashes) - width + 1, PART):
        seed, at = _signed(np.pad(hashes[start : start + PART + width - 1], 1), width)
        out.append((seed, at - 1 + start))
    seed, at = map(np.concatenate, zip(*out))
    text = np.searchsorted(edges, at, "right") - 1
    return text, seed, at - edges[text]


def regions(pairs: list[tuple[int, int]], margin: int) -> list[tuple[int, int, int, int]]:
    """Stretches (from, to, other from, other to) around matches (at, other at) that follow one another."""
    found: list[list[int]] = []
    for at, other in sorted(pairs, key=lambda p: (p[0] - p[1], p[0])):
        last = found[-1] if found else None
        if last and abs((at - other) - last[4]) <= margin // 4 and -margin <= at - last[1] <= 2 * margin:
            found[-1] = [min(last[0], at), max(last[1], at), min(last[2], other), max(last[3], other), at - other]
        else:
            found.append([at, at, other, other, at - other])
    return sorted({(max(0, a - margin), b + margin, max(0, c - margin), d + margin) for a, b, c, d, _ in found})


def alike(own: np.ndarray, other: np.ndarray, width: int, similarity: float) -> list[tuple[int, int]]:
    """Stretches (first, last) of ``own`` whose every ``width`` shingles overlap ``other`` by the similarity."""
    if len(own) < width:
        return []
    shared = np.isin(own, other)
    sums = np.concatenate([[0], np.cumsum(shared)])
    good = np.flatnonzero(sums[width:] - sums[:-width] >= least_shared(width, similarity))
    found: list[list[int]] = []
    for start in good.tolist():
        if found and start <= found[-1][1] + 1:
            found[-1][1] = start + width - 1
        else:
            found.append([start, start + width - 1])
    hits = np.flatnonzero(shared)
    return [(int(hits[np.searchsorted(hits, a)]), int(hits[np.searchsorted(hits, b, "right") - 1])) for a, b in found]


def least_shared(width: int, similarity: float) -> int:
    """How many of ``width`` shingles two sets of that size share at the similarity: x of n give x / (2n - x)."""
    return int(np.ceil(2 * width * similarity / (1 + similarity) - 1e-9))


def earlier_matches(docs: np.ndarray, around: np.ndarray, wanted: np.ndarray, width: int, least: int) -> Iterator[tuple[int, int]]:
    """Pairs (row, row of an earlier document) whose surroundings share a stretch that the row still wants.

    Rows come in the order of ``docs``. ``around`` has the shingles around each
    occurrence of one seed (0: none), ``wanted`` tells for every stretch of
    ``width`` of them whether no match is known yet. Each row is held against one
    distinct surrounding after the other until nothing it wants can be found.
    """

    def good(shared: np.ndarray) -> np.ndarray:
        sums = np.cumsum(np.pad(shared, ((0, 0), (1, 0))), axis=1, dtype=np.int32)
        return sums[:, width:] - sums[:, :-width] >= least

    values, kind, count = np.unique(around, return_inverse=True, return_counts=True)
    kind = kind.reshape(around.shape)
    often = ((count > 1) & (values != 0))[kind]
    wanted = wanted & good(often)  # a stretch of shingles that no other row has cannot match
    rows = np.flatnonzero(wanted.any(1))
    if not len(rows):
        return
    sources = np.flatnonzero(often.sum(1) >= least)
    sources = np.sort(sources[np.unique(kind[sources], axis=0, return_index=True)[1]])
    for source in sources.tolist():
        rows = rows[(docs[rows] > docs[source]) | (rows > source)]
        later = rows[docs[rows] > docs[source]]
        if not len(rows):
            return
        has = np.zeros(len(values), bool)
        has[kind[source]] = True
        has[values == 0] = False
        found = good(has[kind[later]]) & wanted[later]
        for row in later[found.any(1)].tolist():
            yield row, source
        wanted[later] &= ~found
        rows = rows[wanted[rows].any(1)]


def near_duplicate_passages(
    df: DataFrame, id_col: str = "doc_id", text_col: str = "text", least_words: int = 50, similarity: float = 0.8
) -> DataFrame:
    """Passages of at least ``least_words`` words that an earlier document has too, up to small changes.

    Returns (id, start, end, source_id): characters from ``start`` up to ``end``
    repeat a passage of the earlier document ``source_id``. Passages are compared by their sets of five-word
    shingles, letter case aside. Null and short texts have no passages; repeats
    within one document are no result, nor are rows equal in id. Null ids come
    first.

    Candidates agree in two of four minimum hashes. An exact repeat always does;
    a passage of the least length at a similarity of just 0.8 fails to in 2.7 of
    100 cases, a longer or more similar one in far fewer. All occurrences are held
    against the first one. Where that leaves stretches without a match, they are
    held against the others too, each distinct surrounding once; stretches with
    too many shingles of their own drop out before.
    """
    width = least_words - SHINGLE + 1
    docs = documents(df, id_col, text_col)

    def sign(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        hashes = WordHashes()
        for batch in batches:
            for before, texts in batched(batch["text"], BATCH):
                text, seed, at = signatures([hashes.shingles(t) for t in texts], width)
                rows = before + text
                yield pd.DataFrame({"seed": seed, "doc": batch["doc"].to_numpy()[rows], "body": batch["body"].to_numpy()[rows], "at": at})

    places = repeated(docs.mapInPandas(sign, "seed long, doc long, body int, at int"), "signatures")
    firsts = settle(places.groupBy("seed").agg(F.min(F.struct("doc", "body", "at")).alias("first")), "first-signatures")
    met = places.join(firsts, "seed").where("doc != first.doc").select(
        "doc", "body", "at", F.col("first.doc").alias("source"), F.col("first.body").alias("source_body"), F.col("first.at").alias("other")
    )
    found = _compared(docs, met, width, similarity)
    release(firsts)
    rest = _compared(docs, _met_later(docs, places, found, width, similarity), width, similarity)
    return found.union(rest).select(doc_id().alias(id_col), "start", "end", doc_id("source").alias("source_id")).distinct()


def _met_later(docs: DataFrame, places: DataFrame, found: DataFrame, width: int, similarity: float) -> DataFrame:
    """Further pairs of ``places`` for the stretches that ``found`` does not cover, as :func:`_compared` takes them.

    Occurrences with equal surroundings are told by a hash: each is held against
    the first such one alone, and only that one against other surroundings.
    """
    others = places.groupBy("seed").agg(F.count_distinct("doc").alias("docs")).where("docs > 2").select("seed")
    asked = places.join(others, "seed").groupBy("doc", "body").agg(F.collect_set(F.struct("seed", "at")).alias("places"))
    known = found.groupBy("doc", "body").agg(F.collect_set(F.struct("first", "last")).alias("known"))

    def around(text: str, hashes: WordHashes, spans) -> tuple[np.ndarray, np.ndarray]:
        """A text's shingles with ``width`` zeros on both sides, and which stretches have no match yet."""
        own = np.pad(hashes.shingles(text), width)
        wanted = np.ones(len(own) - width + 1, bool)
        for s in spans if spans is not None else ():
            wanted[s["first"] + width : s["last"] + 2] = False
        return own, wanted

    @F.pandas_udf("array<struct<seed: long, at: int, kind: long, open: boolean>>")
    def kinds(texts: pd.Series, places: pd.Series, known: pd.Series) -> pd.Series:
        hashes, out = WordHashes(), []
        for text, here, spans in zip(texts, places, known):
            own, wanted = around(text, hashes, spans)
            real = np.append(0, np.cumsum(own != 0))
            wanted &= real[width:] - real[:-width] >= least_shared(width, similarity)
            left = np.append(0, np.cumsum(wanted))
            out.append([
                {
                    "seed": p["seed"], "at": p["at"], "open": bool(left[min(p["at"] + width + 2, len(wanted))] > left[p["at"]]),
                    "kind": xxhash.xxh64_intdigest(own[p["at"] : p["at"] + 2 * width + 1].tobytes()) - 2**63,
                }
                for p in here
            ])
        return pd.Series(out)

    asked = settle(asked, "asked")
    release(places)
    texts = docs.join(asked, ["doc", "body"]).dropDuplicates(["doc", "body"]).join(known, ["doc", "body"], "left")
    each = settle(texts.select("doc", "body", F.explode(kinds("text", "places", "known")).alias("p")).select("doc", "body", "p.*"), "kinds")
    first = settle(each.groupBy("seed", "kind").agg(F.min(F.struct("doc", "body", "at")).alias("first"), F.min(F.when(F.col("open"), F.col("doc"))).alias("open")), "first-kinds")
    still = each.where("open").join(first.select("seed", "kind", "first"), ["seed", "kind"])
    repeats = still.where("doc != first.doc").select(
        "doc", "body", "at", F.col("first.doc").alias("source"), F.col("first.body").alias("source_body"), F.col("first.at").alias("other")
    )
    # Different surroundings of one seed meet only if the first occurrence of one still lacks a match.
    lacking = (F.col("open") == F.col("first.doc")).cast("int")
    unclear = first.groupBy("seed").agg(F.count(F.lit(1)).alias("n"), F.max(lacking).alias("lacking")).where("n > 1 and lacking = 1")
    unclear = settle(unclear.select("seed", F.ceil(F.col("n") / TOGETHER).cast("int").alias("blocks")), "unclear-seeds")
    lone = first.select("seed", "first.*").union(still.where("doc = first.doc").select("seed", "doc", "body", "at"))
    wanted = lone.join(unclear, "seed").groupBy("doc", "body").agg(F.collect_set(F.struct("seed", "at", "blocks")).alias("places"))

    @F.pandas_udf("array<struct<seed: long, at: int, blocks: int, around: binary, wanted: binary>>")
    def surroundings(texts: pd.Series, places: pd.Series, known: pd.Series) -> pd.Series:
        hashes, out = WordHashes(), []
        for text, here, spans in zip(texts, places, known):
            own, open_ = around(text, hashes, spans)
            out.append([
                {
                    "seed": p["seed"], "at": p["at"], "blocks": p["blocks"],
                    "around": own[p["at"] : p["at"] + 2 * width + 1].tobytes(), "wanted": open_[p["at"] : p["at"] + width + 2].tobytes(),
                }
                for p in here
            ])
        return pd.Series(out)

    texts = docs.join(settle(wanted, "wanted"), ["doc", "body"]).dropDuplicates(["doc", "body"]).join(known, ["doc", "body"], "left")
    rows = texts.select("doc", "body", F.explode(surroundings("text", "places", "known")).alias("p")).select("doc", "body", "p.*")

    def pairs(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = []
            for group in batch["rows"]:
                near = np.frombuffer(b"".join(r["around"] for r in group), np.uint64).reshape(len(group), -1)
                open_ = np.frombuffer(b"".join(r["wanted"] for r in group), bool).reshape(len(group), -1)
                order = np.array([r["doc"] for r in group], np.int64)
                for a, b in earlier_matches(order, near, open_, width, least_shared(width, similarity)):
                    out.append([group[a][c] for c in ("doc", "body", "at")] + [group[b][c] for c in ("doc", "body", "at")])
            yield pd.DataFrame(out, columns=["doc", "body", "at", "source", "source_body", "other"])

    # Very many surroundings are dealt into blocks, and every two blocks are compared in a task of their own.
    block = F.pmod(F.xxhash64("doc", "at"), F.col("blocks")).alias("block")
    dealt = rows.select("*", block).withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks").cast("long") - 1)))
    groups = dealt.groupBy("seed", F.least("block", "other"), F.greatest("block", "other")).agg(F.sort_array(F.collect_list(F.struct("doc", "body", "at", "around", "wanted"))).alias("rows"))
    different = groups.select("rows").mapInPandas(pairs, "doc long, body int, at int, source long, source_body int, other int")
    met = settle(repeats.union(different).distinct(), "later-matches")
    release(each, first, unclear)
    return met


def _compared(docs: DataFrame, met: DataFrame, width: int, similarity: float) -> DataFrame:
    """(doc, body, first, last, start, end, source): passages around the pairs ``met``, as shingles and characters."""
    met = met.groupBy("doc", "body", "source", "source_body").agg(F.collect_set(F.struct("at", "other")).alias("pairs"))

    @F.pandas_udf("array<struct<a: int, b: int, c: int, d: int>>")
    def stretches(pairs: pd.Series) -> pd.Series:
        return pd.Series([[dict(zip("abcd", r)) for r in regions([(p["at"], p["other"]) for p in x], width)] for x in pairs])

    found = settle(
        met.select("doc", "body", "source", "source_body", F.explode(stretches("pairs")).alias("r")).select("doc", "body", "source", "source_body", "r.*"),
        "stretches",
    )

    @F.pandas_udf("array<struct<c: int, d: int, other: binary>>")
    def cut(texts: pd.Series, wanted: pd.Series) -> pd.Series:
        hashes, out = WordHashes(), []
        for text, parts in zip(texts, wanted):
            own = hashes.shingles(text)
            out.append([{"c": p["c"], "d": p["d"], "other": own[p["c"] : p["d"] + 1].tobytes()} for p in parts])
        return pd.Series(out)

    sources = found.groupBy(F.col("source").alias("doc"), F.col("source_body").alias("body")).agg(F.collect_set(F.struct("c", "d")).alias("wanted"))
    originals = docs.join(sources, ["doc", "body"]).dropDuplicates(["doc", "body"]).select(
        F.col("doc").alias("source"), F.col("body").alias("source_body"), F.explode(cut("text", "wanted")).alias("o")
    ).select("source", "source_body", "o.*")
    originals = settle(originals, "originals")
    asked = found.join(originals, ["source", "source_body", "c", "d"]).groupBy("doc", "body").agg(
        F.collect_list(F.struct("a", "b", "source", "other")).alias("asked")
    )

    @F.pandas_udf("array<struct<first: int, last: int, start: int, end: int, source: long>>")
    def verify(texts: pd.Series, asked: pd.Series) -> pd.Series:
        hashes, out = WordHashes(), []
        for text, parts in zip(texts, asked):
            own, spans = hashes.shingles(text), set()
            for p in parts:
                for first, last in alike(own[p["a"] : p["b"] + 1], np.frombuffer(p["other"], np.uint64), width, similarity):
                    spans.add((p["a"] + first, p["a"] + last, p["source"]))
            words = [m.span() for m in re.finditer(r"\S+", text)] if spans else []
            out.append([
                {"first": a, "last": b, "start": words[a][0], "end": words[b + SHINGLE - 1][1], "source": s} for a, b, s in sorted(spans)
            ])
        return pd.Series(out)

    verified = docs.join(asked, ["doc", "body"]).select("doc", "body", F.explode(verify("text", "asked")).alias("p"))
    passages = settle(verified.select("doc", "body", "p.*"), "passages-found")
    release(found, originals)
    return passages


def without_passages(df: DataFrame, passages: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``df`` with the characters of its passages (id, start, end) removed from the text."""
    gone = passages.groupBy(F.col(id_col).alias("_doc")).agg(F.sort_array(F.collect_set(F.struct("start", "end"))).alias("_gone"))

    @F.pandas_udf("string")
    def rest(texts: pd.Series, gone: pd.Series) -> pd.Series:
        out = []
        for text, spans in zip(texts, gone):
            if text is not None and spans is not None:
                kept, at = [], 0
                for s in spans:
                    kept.append(text[at : max(at, s["start"])])
                    at = max(at, s["end"])
                text = "".join([*kept, text[at:]])
            out.append(text)
        return pd.Series(out, dtype=object)

    joined = df.join(gone, F.col(f"`{id_col}`").eqNullSafe(F.col("_doc")), "left")
    return joined.withColumn(text_col, rest(F.col(f"`{text_col}`"), F.col("_gone"))).drop("_doc", "_gone")
